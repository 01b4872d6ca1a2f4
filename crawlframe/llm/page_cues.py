"""Feature extraction for page tokens. Features affect scoring only through their learned weights."""

import re
from collections import Counter

from crawlframe.llm.page_tokens import BlockElement, Page, Token

LANDMARKS = ("article", "main")

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_GENERIC_BLOCK_TAGS = frozenset({"", "body", "div", "html", "p"})
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Maximum number of informative ancestors that contribute features to a token. The innermost ones are used.
_MAX_ANCESTORS = 12


def get_landmark(element: BlockElement) -> str | None:
    """Return `article` or `main` if the element has that tag name or role, otherwise None."""
    return next(
        (
            name
            for name in (element.name, element.attributes.get("role"))
            if name in LANDMARKS
        ),
        None,
    )


class PageOutline:
    """Content statistics for a page's block elements, and the features derived from them."""

    def __init__(self, page: Page):
        #: Word count of each element, including its descendants.
        self.n_words: Counter[BlockElement] = Counter()
        #: Depth of the nearest `<h1>` in each element's subtree, if there is one.
        self.headline_depths: dict[BlockElement, int] = {}
        self._inner_landmarks: dict[BlockElement, set[str]] = {}
        self._marks = {
            element: landmark
            for element in page.boxes
            if (landmark := get_landmark(element))
        }
        for token in page.tokens:
            if token.n_words:
                self.n_words[token.box] += token.n_words
        for element in reversed(page.boxes[1:]):
            self._pass_up(element)
        self._page_words = self.n_words[page.boxes[0]]
        self._describe_boxes(page)

    def best_landmark(self, name: str) -> BlockElement | None:
        """Return the best non-empty landmark of the given type, ranked by headline presence and then word count."""
        candidates = (
            element
            for element, landmark in self._marks.items()
            if landmark == name and self.n_words[element]
        )
        return max(
            candidates,
            key=lambda element: (
                element in self.headline_depths,
                self.n_words[element],
            ),
            default=None,
        )

    def cues(self, token: Token) -> tuple[frozenset[str], tuple[str, ...]]:
        """Return a token's context features and its token-level features."""
        if token.tag:
            return self._places[token.box], ("any",)
        size_bin = min(token.n_words.bit_length(), 7)
        link_density_bin = min(3 * token.n_link_words // token.n_words, 3)
        token_features = (
            "any",
            f"line of {token.box.name}",
            f"size {size_bin}",
            f"links {link_density_bin}",
            self._share(token.n_words),
        )
        return self._places[token.box], token_features

    def names(self, token: Token) -> frozenset[str]:
        """Return only the tag and attribute features of a token's ancestors."""
        return self._names[token.box]

    def _pass_up(self, element: BlockElement) -> None:
        parent = element.parent
        depths = self.headline_depths
        self.n_words[parent] += self.n_words[element]
        if element.name == "h1" and self.n_words[element]:
            depths[element] = 0
        if element in depths:
            depths[parent] = min(
                depths.get(parent, depths[element] + 1), depths[element] + 1
            )
        if element in self._marks or element in self._inner_landmarks:
            subtree_landmarks = self._inner_landmarks.get(element, set()) | {
                self._marks.get(element)
            }
            self._inner_landmarks.setdefault(parent, set()).update(subtree_landmarks)

    def _describe_boxes(self, page: Page) -> None:
        root = page.boxes[0]
        best_landmarks = {name: self.best_landmark(name) for name in LANDMARKS}
        regions = {
            name: f"outside {self._kind(name, element)}" if element else f"no {name}"
            for name, element in best_landmarks.items()
        }
        regions["headline"] = (
            self._headline_zone(root) if root in self.headline_depths else "no headline"
        )
        states = {root: ((), regions)}
        self._names, self._places = {root: frozenset()}, {
            root: frozenset(regions.values())
        }
        for element in page.boxes[1:]:
            parent_state = ancestor_features, regions = states[element.parent]
            element_features = self._own_names(element)
            if landmark := self._marks.get(element):
                element_features += [f"{landmark} within {landmark}"] * (
                    regions[landmark].startswith("in the")
                    and element is not best_landmarks[landmark]
                )
                regions = regions | {
                    landmark: f"{'in the' if element is best_landmarks[landmark] else 'in another'} {self._kind(landmark, element)}"
                }
            if element_features:
                ancestor_features = (
                    *ancestor_features[1 - _MAX_ANCESTORS :],
                    element_features,
                )
            if self.headline_depths.get(element):
                regions = regions | {"headline": self._headline_zone(element)}
            states[element] = ancestor_features, regions
            if states[element] == parent_state:
                self._names[element], self._places[element] = (
                    self._names[element.parent],
                    self._places[element.parent],
                )
            else:
                self._names[element] = frozenset().union(*ancestor_features)
                self._places[element] = self._names[element].union(regions.values())

    def _own_names(self, element: BlockElement) -> list[str]:
        """Return features for an element's tag and its class, id and role words, prefixed with its structural type.

        The prefix is needed because a word like `sidebar` means different things on a standalone element, on a wrapper
        around the article, and in a section anchor.
        """
        if (
            element.name in ("body", "html")
            or element.name in _GENERIC_BLOCK_TAGS
            and not element.attributes
        ):
            return []
        inner_landmarks, prefix = self._inner_landmarks.get(element, ()), (
            "landmark" if element in self._marks else "box"
        )
        if "main" in inner_landmarks or self.headline_depths.get(element, 0) > 1:
            prefix = "frame"
        elif "article" in inner_landmarks:
            prefix = "holder"
        features = (
            []
            if element.name in _GENERIC_BLOCK_TAGS or element.name in LANDMARKS
            else [f"{prefix} <{element.name}>"]
        )
        for attribute in ("class", "id", "role") if element.attributes else ():
            words = _NAME_WORD.findall(element.attributes.get(attribute, ""))
            is_anchor = attribute == "id" and (
                element.name in _HEADINGS
                or element.name == "section"
                and len(words) > 1
            )
            features += [
                f"{'anchor' if is_anchor else prefix} {word.lower()}" for word in words
            ]
        return features

    def _kind(self, name: str, element: BlockElement) -> str:
        return (
            f"{name} with headline"
            if element in self.headline_depths
            else f"{name} of {self._share(self.n_words[element])}"
        )

    def _headline_zone(self, element: BlockElement) -> str:
        return f"headline {min(self.headline_depths[element], 2)} below {'page' if element.name in ('', 'body') else 'box'}"

    def _share(self, n_words: int) -> str:
        """Bin a word count by its fraction of the page total: all, over a half, over a quarter and so on."""
        log2_bin = (self._page_words // max(n_words, 1)).bit_length()
        return (
            "share all" if n_words == self._page_words else f"share {min(log2_bin, 5)}"
        )
