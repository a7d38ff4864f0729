"""Prune boilerplate nodes from a page using importance scores from its site's tree."""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from forgepulse.llm.html_blocks import GENERIC_SERIES, Node

# Adverts and comments differ on every page, so entropy alone would misclassify them as content.
BOILERPLATE_WEIGHT = 0.25
# Minimum share of a page's important text that the article must contain.
MIN_ARTICLE_SHARE = 0.3


class NodeRole(IntEnum):
    """A node's role as inferred from the page's markup. ``FURNITURE`` means boilerplate."""

    PLAIN = 0
    ARTICLE = 1
    FURNITURE = 2
    MAIN = 3


@dataclass(frozen=True)
class PageLayout:
    """A page's nodes in document order. ``importance`` and ``chars`` are site-level statistics."""

    parents: np.ndarray
    roles: np.ndarray
    series: np.ndarray
    headings: np.ndarray
    importance: np.ndarray
    chars: np.ndarray

    def prune(self, threshold: float, trust_markup: bool) -> np.ndarray:
        """Return a mask of nodes that meet ``threshold`` and are not inside a pruned subtree.

        A subtree's importance is the mean importance of its nodes, weighted by text length. A
        subtree containing the article or most of the important content is never pruned, however
        much boilerplate it also contains.
        """
        is_declared = (
            np.isin(self.roles, (NodeRole.ARTICLE, NodeRole.MAIN)) & trust_markup
        )
        weights = np.where(
            (self.roles == NodeRole.FURNITURE) & trust_markup, BOILERPLATE_WEIGHT, 1
        )
        importance = np.where(is_declared, 1, self.importance * weights)
        is_important = importance >= threshold
        scores = importance * self.chars
        subtree_sums = np.column_stack(
            [
                scores,
                self.chars,
                scores * is_important,
                is_declared,
                np.ones(len(scores)),
            ]
        )
        for node in range(len(scores) - 1, 0, -1):
            subtree_sums[self.parents[node]] += subtree_sums[node]
        subtree_scores, subtree_chars, subtree_content, n_declared, n_nodes = (
            subtree_sums.T
        )
        keep_mask = (subtree_scores >= threshold * subtree_chars) | (
            2 * subtree_content > subtree_content[0]
        )
        keep_mask |= n_declared > 0
        for node in range(1, len(scores)):
            keep_mask[node] &= keep_mask[self.parents[node]]
        keep_mask &= is_important
        if trust_markup:
            subtree_ends = np.arange(len(scores)) + n_nodes.astype(int)
            keep_mask &= is_declared | self._article(scores * keep_mask, subtree_ends)
        return keep_mask

    def _article(
        self, content_scores: np.ndarray, subtree_ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of nodes from the heading to the end of the body, plus declared articles.

        The body starts as the highest-scoring node and its siblings in the same series. It expands
        to its parent until it reaches the heading and holds ``MIN_ARTICLE_SHARE``. If a container
        holds both heading and body, the non-heading leaf nodes directly after the body are also
        included. The subtree of node ``i`` spans the indices ``[i, subtree_ends[i])``.
        """
        body = int(content_scores.argmax())
        title = self._heading_of(body, content_scores, subtree_ends)
        while True:
            parent = self.parents[body]
            contains_title = body <= title < subtree_ends[body]
            body_nodes = [body]
            if not (contains_title and self.series[body] == GENERIC_SERIES):
                descendants = np.arange(parent + 1, subtree_ends[parent])
                is_same_series = self.series[descendants] == self.series[body]
                body_nodes = descendants[
                    is_same_series & (self.parents[descendants] == parent)
                ]
            start = min(title, body_nodes[0])
            end = subtree_ends[body_nodes[-1]]
            has_min_share = (
                content_scores[start:end].sum()
                >= MIN_ARTICLE_SHARE * content_scores.sum()
            )
            if body == 0 or (parent <= title and has_min_share):
                break
            body = parent
        if parent != 0 and not contains_title:
            while (
                end < subtree_ends[parent]
                and subtree_ends[end] == end + 1
                and not self.headings[end]
            ):
                end += 1
        article_mask = np.zeros(len(content_scores), bool)
        article_mask[start:end] = True
        article_mask[parent] |= not contains_title or len(body_nodes) > 1
        for node in np.flatnonzero(self.roles == NodeRole.ARTICLE):
            article_mask[node : subtree_ends[node]] = True
        return article_mask

    def _heading_of(
        self, body: int, content_scores: np.ndarray, subtree_ends: np.ndarray
    ) -> int:
        """Return the last top-ranked important heading in or before ``body``, else ``body``."""
        ranks = (self.headings * (content_scores > 0))[: subtree_ends[body]]
        return int(np.flatnonzero(ranks == ranks.max())[-1]) if ranks.any() else body


def infer_node_roles(nodes: list[Node]) -> list[int]:
    """Infer the role of each node from a single page's markup.

    Content wrappers that only have a boilerplate-like name are not marked as boilerplate, and
    neither is a header containing an article heading. If one article contains the page title,
    articles without it are treated as comments or teasers.
    """
    subtree_chars = [node.chars for node in nodes]
    has_title = [node.has_title for node in nodes]
    first_main = next((index for index, node in enumerate(nodes) if node.is_main), None)
    has_main = [index == first_main for index in range(len(nodes))]
    has_heading = [node.heading > 0 for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        subtree_chars[parent] += subtree_chars[index]
        has_title[parent] |= has_title[index]
        has_main[parent] |= has_main[index]
        has_heading[parent] |= has_heading[index]
    titled_articles = {
        index
        for index, node in enumerate(nodes)
        if node.is_article and has_title[index]
    }

    roles = [NodeRole.PLAIN] * len(nodes)
    for index, node in enumerate(nodes):
        has_most_text = 2 * subtree_chars[index] > subtree_chars[0]
        is_wrapper = (has_title[index] or has_main[index]) and has_most_text
        is_heading = has_title[index] and (node.in_main or has_main[index])
        if node.is_header and has_heading[index]:
            container = nodes[node.parent]
            in_text_container = (
                node.parent != 0 and 2 * container.chars > subtree_chars[node.parent]
            )
            is_heading |= (
                node.in_main
                or node.names_article
                or container.names_article
                or in_text_container
            )
        is_boilerplate = node.is_furniture and not (is_wrapper or is_heading)
        is_body = (
            node.parent in titled_articles
            and 2 * subtree_chars[index] > subtree_chars[node.parent]
        )
        is_secondary_article = (
            node.is_article
            and bool(titled_articles)
            and not (index in titled_articles or is_body)
        )
        if (
            is_boilerplate
            or is_secondary_article
            or roles[node.parent] == NodeRole.FURNITURE
        ):
            roles[index] = NodeRole.FURNITURE
    return _mark_non_article_boilerplate(nodes, roles)


def _mark_non_article_boilerplate(nodes: list[Node], roles: list[int]) -> list[int]:
    """Mark nodes outside the declared article as boilerplate if it has the title or most text."""
    plain_nodes = [node for node, role in zip(nodes, roles) if role == NodeRole.PLAIN]
    main_chars = sum(node.chars for node in plain_nodes if node.in_main)
    has_title = any(node.has_title and node.in_main for node in plain_nodes)
    if not has_title and 2 * main_chars <= sum(node.chars for node in plain_nodes):
        return roles
    wrappers = {node.parent for node in plain_nodes if node.is_main}
    for index, node in enumerate(nodes):
        if not node.in_main:
            roles[index] = NodeRole.FURNITURE
        elif roles[index] == NodeRole.PLAIN and index not in wrappers:
            if node.is_article:
                roles[index] = NodeRole.ARTICLE
            elif node.is_main or node.has_title:
                roles[index] = NodeRole.MAIN
    return roles
