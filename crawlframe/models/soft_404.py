"""Detect soft 404s (error pages served with status 200) using only the page body."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, regexp_extract_all

from crawlframe.functions import markup
from crawlframe.functions.sql import evaluate_once
from crawlframe.sources.scratch import materialize, new_scratch_path


def split_by_url(writes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label` and `subset`, assigning a quarter of labelled URLs, with all their versions, to `test` by hash."""
    subset_expr = """CASE WHEN soft_404 IS NULL THEN 'unlabelled'
        WHEN substr(md5(url), 1, 1) IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END"""
    return writes.join(labels, "put_id", "left").selectExpr(
        *writes.columns, f"{subset_expr} AS subset", "soft_404 AS label"
    )


def with_terms(pages: DataFrame) -> DataFrame:
    """Replace `body` with `terms`: its distinct words plus log-scale buckets of its word, link and byte counts."""
    parsed = evaluate_once(
        pages,
        words=regexp_extract_all(
            lower(markup.extract_visible_text("body")), lit(r"[\p{L}\p{N}]+"), 0
        ),
        n_links=F.size(markup.extract_hrefs("body")),
    )
    size_exprs = {"words": "size(words)", "links": "n_links", "bytes": "length(body)"}
    size_buckets = ", ".join(
        f"concat('{name}:', int(2 * log2(1 + {size})))"
        for name, size in size_exprs.items()
    )
    return parsed.withColumn(
        "terms", expr(f"array_union(words, array({size_buckets}))")
    ).drop("body", "words", "n_links")


def train(examples: DataFrame, folder: str | None = None) -> PipelineModel:
    """Fit a logistic regression to rows of `(terms, label)` and save it to a new `folder`."""
    spark = examples.sparkSession
    # Add one featureless example per class so the fit is defined even if one or both classes are missing.
    prior = spark.sql(
        "SELECT CAST(array() AS array<string>) AS terms, explode(array(0D, 1D)) AS label"
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
            ),
            LogisticRegression(
                regParam=0.005, standardization=False, maxIter=30, tol=1e-4
            ),
        ]
    )
    folder = folder or new_scratch_path(spark)
    pipeline.fit(
        materialize(examples.selectExpr("terms", "double(label) AS label").union(prior))
    ).save(folder)
    # Reload to drop the training summary, which references the session and cannot be serialized to executors.
    return PipelineModel.load(folder)


def score(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace `terms` with `score`, the probability that the page is a soft 404."""
    scored = model.transform(pages).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return scored.select(*pages.drop("terms").columns, "score")
