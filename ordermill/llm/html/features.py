"""Per-node features for the tree model. No feature depends on the language of the text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from ordermill.llm.core.ragged import Ragged
from ordermill.llm.html.outline import HEADING_TAGS, TEXT_TAG, Node, Outline
from ordermill.llm.html.tree_model import FEATURE_BUCKETS, Forest

# Keywords in tag names and in class, id and role attributes that indicate an element's role.
_ROLE_WORDS = {
    "menu": r"nav\w*|\w+nav|\w*menu\w*|breadcrumbs?|pagination|pager|topbar|toolbar|tags",
    "header": r"\w*header|masthead|hdr|branding|logo",
    "footer": r"\w*footer|foot|ftr|contentinfo|copyright|colophon|legal",
    "side": r"a?side|\w*sidebar|rail|complementary|widgets?|related|recommend\w*|trending|popular",
    "notice": r"cookies?\w*|consent|gdpr|notices?|alert\w*|popup|modal|dialog|overlay|hidden",
    "advert": (
        r"ads?|adv|ad(?:vert|slot|box|unit|sby)\w*|sponsor\w*|promo\w*|banner|shar(?:e|ing)|social"
    ),
    "form": r"form|newsletter|subscri\w*|signup|login|search|button|select|textarea|label",
    "comments": r"comment(?:s|list|box)?|cmt|repl(?:y|ies)|respon(?:d|ses)|discussion|thread",
    "article": r"article\w*|content|main|post|entry|story|text|prose",
}
_ROLE_PATTERN = re.compile(
    "|".join(f"(?P<{role}>{words})" for role, words in _ROLE_WORDS.items())
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MIN_PARAGRAPH_CHARS = 80
_DOMINANT_SHARE = 0.8

Relation = tuple[str, int, int]


def build_forest(outlines: Sequence[Outline]) -> Forest:
    """Flatten the outlines into one forest with consecutive node indices and hashed features."""
    parents = []
    depths = []
    is_leaf = []
    features = []
    feature_counts = []
    for outline in outlines:
        offset = len(parents)
        for node, node_features in zip(outline.nodes, _extract_features(outline)):
            parents.append(offset + max(node.parent, 0))
            depths.append(node.depth)
            is_leaf.append(node.tag == TEXT_TAG)
            features += map(_hash_feature, node_features)
            feature_counts.append(len(node_features))
    arrays = (np.array(values, np.int64) for values in (parents, depths, is_leaf))
    return Forest(
        *arrays, Ragged.of_lengths(np.array(features, np.uint16), feature_counts)
    )


@lru_cache(maxsize=1 << 16)
def _hash_feature(feature: tuple) -> int:
    # Booleans equal 0 and 1 as cache keys, so they must also hash to the same buckets.
    normalised = [int(part) if isinstance(part, bool) else part for part in feature]
    return zlib.crc32(repr(normalised).encode()) % FEATURE_BUCKETS


@lru_cache(maxsize=1 << 12)
def _infer_role_and_words(tag: str, names: str) -> tuple[str, tuple[str, ...]]:
    """Return the inferred role ("article" has lowest priority) and the words in ``names``."""
    words = tuple(sorted({word.lower() for word in _WORD_PATTERN.findall(names)}))
    matched_roles = {
        match.lastgroup
        for match in map(_ROLE_PATTERN.fullmatch, (tag, *words))
        if match
    }
    return next((role for role in _ROLE_WORDS if role in matched_roles), ""), words


def _extract_features(outline: Outline) -> Iterator[list[tuple]]:
    nodes = outline.nodes
    roles_and_words = [_infer_role_and_words(node.tag, node.names) for node in nodes]
    headline = _find_headline(outline)
    headline_relations = _compute_landmark_relations(nodes, headline)
    enclosing_roles = _find_enclosing_roles(
        nodes, [role for role, _ in roles_and_words], headline_relations
    )
    lead, densest = _find_body_landmarks(nodes, enclosing_roles, headline)
    lead_relations = _compute_landmark_relations(nodes, lead)
    densest_relations = _compute_landmark_relations(nodes, densest)
    page_chars = max(1, nodes[0].chars - nodes[0].link_chars)

    children = _build_child_lists(nodes)
    in_article = [False]
    for index, (node, (role, words)) in enumerate(zip(nodes, roles_and_words)):
        if index:
            in_article.append(in_article[node.parent] or role == "article")
        parent = nodes[max(node.parent, 0)]
        tag = f"{parent.tag}{TEXT_TAG}" if node.tag == TEXT_TAG else node.tag
        size_bin = min((node.chars - node.link_chars).bit_length(), 10)
        link_density_bin = -(-4 * node.link_chars // max(node.chars, 1))
        positions = (
            headline_relations[index][0],
            lead_relations[index][0],
            densest_relations[index][0],
        )
        yield [
            ("tag", tag),
            ("parent", tag, parent.tag),
            ("role", role, positions[0] == "holds", positions[2] == "holds"),
            ("surroundings", enclosing_roles[index]),
            (
                "surrounded",
                bool(enclosing_roles[index]),
                in_article[index],
                positions[0],
            ),
            ("size", node.tag == TEXT_TAG, size_bin),
            ("links", link_density_bin, size_bin > 6),
            ("tag links", tag, link_density_bin),
            ("controls", node.controls > 0, positions[2] == "holds"),
            ("share", 4 * (node.chars - node.link_chars) // page_chars),
            ("headline", *headline_relations[index]),
            ("lead", *lead_relations[index]),
            ("densest", *densest_relations[index]),
            ("sides", *positions),
            ("tag headline", tag, *headline_relations[index][:2]),
            ("tag lead", tag, *lead_relations[index]),
            (
                "opening",
                *(nodes[child].tag for child in children[index][:2]),
                positions[0],
            ),
            ("siblings", tag, min(len(children[max(node.parent, 0)]), 4), positions[2]),
            *(("word", word) for word in words),
        ]


def _build_child_lists(nodes: list[Node]) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in nodes]
    for index, node in enumerate(nodes[1:], 1):
        if node.chars:
            children[node.parent].append(index)
    return children


def _find_enclosing_roles(
    nodes: list[Node], roles: list[str], headline_relations: list[Relation]
) -> list[str]:
    """Return the outermost role other than "article" among each node and its ancestors.

    Wrappers are ignored because they may be named after a descendant, as in "has-sidebar". A node
    is a wrapper if it contains the headline or, on a page without one, nearly all non-link text.
    """
    enclosing_roles = [""]
    wrapper_threshold = _DOMINANT_SHARE * (nodes[0].chars - nodes[0].link_chars)
    for node, role, (position, *_) in zip(nodes[1:], roles[1:], headline_relations[1:]):
        is_wrapper = position == "holds" or (
            position == "none" and node.chars - node.link_chars > wrapper_threshold
        )
        enclosing_roles.append(
            enclosing_roles[node.parent]
            or ("" if is_wrapper or role == "article" else role)
        )
    return enclosing_roles


def _find_headline(outline: Outline) -> int | None:
    """Find the heading that best matches the page title, or else the first unlinked ``h1``."""
    candidates = []
    for node in outline.nodes[1:]:
        tag = outline.nodes[node.parent].tag
        if node.tag == TEXT_TAG and tag in HEADING_TAGS:
            title_match_chars = (
                node.chars if node.chars > 8 and node.text in outline.title else 0
            )
            if title_match_chars or (tag == "h1" and not node.link_chars):
                candidates.append((-title_match_chars, tag, node.parent))
    return min(candidates)[-1] if candidates else None


def _find_body_landmarks(
    nodes: list[Node], enclosing_roles: list[str], headline: int | None
) -> tuple[int | None, int | None]:
    """Find the first paragraph after the headline and the element whose children have most prose."""
    lead, prose_chars = None, {}
    for index, node in enumerate(nodes):
        if (
            node.tag == TEXT_TAG
            and not enclosing_roles[index]
            and node.parent != headline
        ):
            chars = node.chars - node.link_chars
            container = max(nodes[node.parent].parent, 0)
            prose_chars[container] = prose_chars.get(container, 0) + chars
            if (
                lead is None
                and chars >= _MIN_PARAGRAPH_CHARS
                and index > (headline or 0)
            ):
                lead = node.parent
    return lead, max(prose_chars, key=prose_chars.get, default=None)


def _compute_landmark_relations(
    nodes: list[Node], landmark: int | None
) -> list[Relation]:
    """Return ``(position, steps_up, steps_down)`` for each node relative to a landmark node.

    Steps go up from the landmark to the lowest common ancestor, then down to the node. Both counts
    are capped at 4.
    """
    if landmark is None:
        return [("none", 0, 0)] * len(nodes)
    ancestor_distances, index = {}, landmark
    while index >= 0:
        ancestor_distances[index], index = (
            min(len(ancestor_distances), 4),
            nodes[index].parent,
        )
    relations = []
    for index, node in enumerate(nodes):
        if index in ancestor_distances:
            relations.append(("holds", ancestor_distances[index], 0))
        else:
            _, steps_up, steps_down = relations[node.parent]
            position = (
                "within" if steps_up == 0 else "before" if index < landmark else "after"
            )
            relations.append((position, steps_up, min(steps_down + 1, 4)))
    return relations
