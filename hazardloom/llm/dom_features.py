"""Numeric features for every DOM node in a batch of pages. Subtrees are contiguous ranges, so features use prefix sums."""

from __future__ import annotations

import numpy as np

from hazardloom.llm.dom import (
    CUE_BITS,
    HASHED_BITS,
    HEADING_TAGS,
    FLAG_BITS,
    ROOT,
    TEXT,
    DomForest,
)

_TAG_GROUPS = {
    "text": {TEXT},
    "paragraph": {"p", "blockquote", "pre"},
    "headline": {"h1"},
    "heading": HEADING_TAGS - {"h1"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "figure": {"figure", "figcaption"},
    "article": {"article"},
    "main": {"main"},
    "section": {"section"},
    "root": {ROOT},
}
_GROUP_BY_TAG = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}


class _TreeIndex:
    def __init__(self, forest: DomForest) -> None:
        parents = np.array(forest.parents)
        self.nodes = np.arange(len(parents))
        self.ends = np.array(forest.ends)
        self.roots = np.flatnonzero(parents < 0)
        self.pages = np.cumsum(parents < 0) - 1
        self.root_of = self.roots[self.pages]
        self.parents = np.where(parents < 0, self.nodes, parents)

    def between(
        self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[stops] - prefix_sums[starts]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        return self.between(values, self.nodes, self.ends)

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, values * (self.parents != self.nodes), len(values)
        )

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` within its page. Ties go to the first node."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.pages]
        return np.minimum.reduceat(
            np.where(is_max, self.nodes, len(values)), self.roots
        )[self.pages]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        return (self.nodes <= targets) & (targets < self.ends)

    def side_of(self, targets: np.ndarray) -> np.ndarray:
        """Return each node's position relative to its target: 0 before, 1 ancestor, 2 within its subtree, 3 after."""
        return (
            (self.ends > targets).astype(int)
            + (self.nodes >= targets)
            + (self.nodes >= self.ends[targets])
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _FeatureBuilder:
    """Build the four feature groups from shared, precomputed counts."""

    def __init__(self, forest: DomForest) -> None:
        tree = self._tree = _TreeIndex(forest)
        self._groups = np.array(
            [_GROUP_BY_TAG.get(tag, len(_TAG_GROUPS)) for tag in forest.tags]
        )
        cues = self._cues = np.array(forest.cues)
        self._has_mark = {name: cues & bit > 0 for name, bit in FLAG_BITS.items()}
        self._is_a = {
            name: self._groups == group_id for group_id, name in enumerate(_TAG_GROUPS)
        }
        # A topic word in a section's name or only in an id may describe the article, so treat it as a separate cue.
        is_unambiguous = self._has_mark["firm"] | (
            self._has_mark["styled"] & ~self._is_a["section"]
        )
        has_boilerplate_cue = cues & (sum(CUE_BITS.values()) - CUE_BITS["content"]) > 0
        self._is_marginal = has_boilerplate_cue & is_unambiguous
        self._may_be_topic = has_boilerplate_cue & ~is_unambiguous
        self._has_cue = {
            name: (cues & bit > 0) & ~self._may_be_topic
            for name, bit in CUE_BITS.items()
        }
        self._is_sentence = np.array(
            [text[-1:] in (".", "!", "?", "。") for text in forest.texts]
        )

        # Prose is the text outside links.
        self._own_chars = np.fromiter(map(len, forest.texts), np.int64)
        self._own_prose = self._own_chars - np.array(forest.link_chars)
        self._chars, self._n_runs = tree.below(self._own_chars), tree.below(
            self._is_a["text"]
        )
        prose_chars = tree.below(self._own_prose)
        self._link_density = 1 - _safe_ratio(prose_chars, self._chars)
        self._page_share = _safe_ratio(prose_chars, prose_chars[tree.root_of])
        # A text run that is its element's only text uses that element's parent and siblings.
        self._holder = np.where(
            self._is_a["text"] & (self._n_runs[tree.parents] == 1),
            tree.parents,
            tree.nodes,
        )

        # Wrappers around the headline often have misleading names. A heading in the site banner is not a headline.
        self._inherited = {
            name: tree.above(self._has_cue[name])
            for name in ("content", "banner", "comment")
        }
        is_site_name = (self._inherited["banner"] > 0) & (
            self._inherited["content"] == 0
        )
        self._has_headline = tree.below(self._is_a["headline"] & ~is_site_name) > 0
        self._n_firmly_marginal = tree.above(self._is_marginal & ~self._has_headline)

    def density(self) -> list[np.ndarray]:
        tree = self._tree
        chars = self._chars
        n_runs = self._n_runs
        chars_per_node = _safe_ratio(chars, tree.ends - tree.nodes)
        chars_per_run = _safe_ratio(chars, n_runs)
        sentence_ratio = _safe_ratio(tree.below(self._is_sentence), n_runs)
        return [
            chars,
            n_runs,
            chars_per_node,
            chars_per_run,
            sentence_ratio,
            self._link_density,
            self._page_share,
        ]

    def markup(self) -> list[np.ndarray]:
        """Return features from the tags and attribute tokens of each node and its ancestors."""
        tree = self._tree
        node_features = [
            *self._has_cue.values(),
            self._is_marginal,
            self._is_a["text"],
            self._has_headline,
        ]
        ancestor_features = [
            tree.above(in_group) > 0
            for name, in_group in self._is_a.items()
            if name not in ("text", "root")
        ]
        node_features.append(self._has_cue["content"][tree.parents[self._holder]])
        node_features += [self._may_be_topic, tree.above(self._may_be_topic)]
        node_features += [self._has_mark["classed"], self._has_mark["unknown"]]
        node_features += [self._cues & bit > 0 for bit in HASHED_BITS]
        return [
            *node_features,
            *ancestor_features,
            *self._inherited.values(),
            tree.above(self._is_marginal),
            self._n_firmly_marginal,
        ]

    def place(self) -> list[np.ndarray]:
        """Return features for each node's depth and its position in the page and relative to three reference nodes.

        ``content_node`` is the element whose direct paragraphs contain the most prose. ``headline`` is the heading
        nearest to it, and ``article_node`` is the smallest element containing both the headline and additional prose.
        """
        tree = self._tree
        in_group = self._is_a
        is_content = self._n_firmly_marginal == 0
        depth = tree.above(np.ones(len(is_content)))
        prose_chars = tree.below(self._own_prose * is_content)
        content_node = tree.best_of_page(
            tree.of_children(prose_chars * (self._n_runs == 1))
        )
        common_ancestor_depth = tree.above(tree.holds(content_node))
        is_candidate = np.where(
            self._has_headline[tree.root_of],
            in_group["headline"],
            in_group["heading"] & is_content,
        )
        headline = tree.best_of_page(
            is_candidate * (common_ancestor_depth + is_content / 2)
        )
        has_multiple_runs = tree.below(is_content & (self._own_prose > 0)) > 1
        article_node = tree.best_of_page(
            depth
            * (tree.holds(headline) & has_multiple_runs & ~self._has_cue["banner"])
        )
        is_article_or_main = (in_group["article"] | in_group["main"]) & is_content
        return [
            depth,
            depth - common_ancestor_depth,
            depth[content_node] - common_ancestor_depth,
            depth[headline] - tree.above(tree.holds(headline)),
            *(
                tree.side_of(reference_node)
                for reference_node in (content_node, headline, article_node)
            ),
            tree.side_of(article_node)[content_node],
            (depth - depth[article_node]) * (tree.side_of(article_node) == 2),
            prose_chars[article_node],
            self._n_runs[article_node],
            self._has_headline[tree.root_of],
            np.where(
                tree.below(is_article_or_main)[tree.root_of] > 0,
                tree.above(is_article_or_main) > 0,
                0.5,
            ),
            _safe_ratio(prose_chars, prose_chars[tree.root_of]),
            _safe_ratio(
                tree.between(self._own_chars, tree.root_of, tree.nodes),
                self._chars[tree.root_of],
            ),
            tree.between(in_group["text"], tree.ends, tree.ends[tree.root_of]),
        ]

    def siblings(self) -> list[np.ndarray]:
        tree = self._tree
        chars = self._chars
        effective_node = self._holder
        parent = tree.parents[effective_node]
        sibling_group_keys = tree.parents * (len(_TAG_GROUPS) + 1) + self._groups
        # Content appended to an article typically sits in a named container after the article's own paragraphs.
        n_sibling_paragraphs = tree.of_children(self._is_a["paragraph"])[tree.parents]
        content_prose_chars = self._own_prose * (self._n_firmly_marginal == 0)
        is_last = (
            tree.between(content_prose_chars, tree.ends, tree.ends[tree.parents]) == 0
        )
        has_unknown_name = self._has_mark["unknown"] & ~self._has_cue["content"]
        is_container = (
            has_unknown_name & (tree.ends - tree.nodes > 2) & ~self._has_headline
        )
        is_appended = (
            is_container
            & is_last
            & self._has_mark["classed"]
            & (self._groups == len(_TAG_GROUPS))
        )
        return [
            tree.above(is_appended * n_sibling_paragraphs),
            tree.above(self._may_be_topic * self._link_density).round(6),
            n_sibling_paragraphs[effective_node],
            self._is_a["paragraph"][effective_node],
            tree.of_children(np.ones(len(chars)))[parent],
            np.bincount(sibling_group_keys)[sibling_group_keys][effective_node],
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars, self._n_runs)[parent],
            self._page_share[parent],
            self._link_density[parent],
            self._link_density[tree.parents[parent]],
        ]


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
    builder = _FeatureBuilder(forest)
    return np.array(
        [*builder.density(), *builder.markup(), *builder.place(), *builder.siblings()],
        np.float32,
    )
