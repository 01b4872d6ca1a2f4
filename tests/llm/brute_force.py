"""Brute-force reference implementations of the corpus operators, and synthetic text generators."""

import base64
import os
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from xxhash import xxh64_intdigest

from crawlframe.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN
from crawlframe.llm.word_bpe import DEFAULT_TOKENIZER_FILE

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words; in practice, texts from different seeds share no word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(
    symbols: Sequence[str], n_edits: int, alphabet: Sequence[str], rng: random.Random
) -> list[str]:
    """Return a copy of `symbols` with random insertions, substitutions and deletions."""
    edited = list(symbols)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(edited) or 1), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        edited[pos : pos + n_removed] = rng.choices(alphabet, k=n_added)
    return edited


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute the full-matrix Levenshtein distance to `text`, or to its closest substring if `anywhere` is set."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + shingle_words]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def simhash_groups(docs: list[tuple]) -> list[tuple[int, int, int]]:
    """Cluster near-duplicates and return `(doc_id, fingerprint, smallest ID in the connected component)` rows."""
    hashes, components = {doc_id: simhash(text) for doc_id, text in docs}, {}
    for root in sorted(hashes):
        stack = [] if root in components else [root]
        while stack:
            current = hashes[stack.pop()]
            neighbors = [
                key
                for key, other in hashes.items()
                if key not in components and (current ^ other).bit_count() <= 2
            ]
            components |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return [(doc_id, hashes[doc_id], components[doc_id]) for doc_id, _ in docs]


def deduplicate_lines(
    docs: list[tuple], max_edits: int = 2, min_chars: int = 30
) -> list[tuple]:
    """Return `(doc_id, text, removed line numbers)` rows, comparing each line to all earlier ones of similar length."""
    seen_by_length: dict[int, dict[str, set]] = {}

    def is_duplicate(line: str) -> bool:
        if line in seen_by_length.setdefault(len(line), {}):
            return True
        lengths = range(
            max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
        )
        words = set(line.split())
        is_near_duplicate = len(line) >= min_chars and any(
            len(words - other_words) <= 2 * max_edits
            and edit_distance(line, other) <= max_edits
            for length in lengths
            for other, other_words in seen_by_length.get(length, {}).items()
        )
        seen_by_length[len(line)][line] = words
        return is_near_duplicate

    results = []
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        removed = [
            line_no
            for line_no, line in enumerate(lines)
            if split_words(line) and is_duplicate(line)
        ]
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, text and deduped_text, removed))
    return results


def deduplicate_passages(docs: list[tuple], window_words: int = 20) -> list[tuple]:
    """Remove previously seen word windows and return `(doc_id, text, n_words, n_removed)` rows."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            removed.update(range(start, start + window_words) if window in seen else ())
            seen.add(window)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, deduped_text, len(words), len(removed)))
    return results


def plain_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def periodic_runs(
    words: Sequence[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return `(start, length, period)` for each periodic run by comparing the text with itself at every shift."""
    vocab, runs = {}, []
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    for period in range(1, len(words) // 2 + 1):
        is_equal = (word_ids[:-period] == word_ids[period:]).tobytes()
        for match in re.finditer(
            b"\x01{%d,}" % max(period, min_words - period), is_equal
        ):
            run = words[match.start() : match.end() + period]
            if not any(
                run[shorter_period:] == run[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: Sequence[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def periodic_run_report(words: Sequence[str]) -> tuple:
    runs = periodic_runs(words)
    longest_run = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest_run = (start, length, period, 1000 * length // period)
    serialized_runs = "".join(",".join(map(str, run)) + "\n" for run in runs)
    return (
        len(runs),
        *longest_run,
        digest(serialized_runs),
        digest(collapse_runs(words, runs)),
    )


def trie_report(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Build the trie report from ordered `(role, text)` turns by listing each prefix's conversations and subtree."""
    conv_ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in conv_ids_by_prefix:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    n_children = Counter(node[:-1] for node in conv_ids_by_prefix if node)
    return [
        (
            *(
                ids[0],
                len(node),
                conv_ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                n_children[node],
            ),
            sum(not n_children[other] for other in subtrees[node]),
            sum(
                (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtrees[node]
                if other
            ),
            digest(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in conv_ids_by_prefix.items()
    ]
