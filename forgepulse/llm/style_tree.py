"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOM trees of all pages of a host are merged node by node. A node is important if its text varies
across pages (content entropy) or its children have many different layouts (presentation entropy).
Each page is then mapped onto its site's tree and its unimportant branches are pruned.

The merged tree is a table with one row per node, built with grouped aggregations, so a host never
has to fit in a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import apply_text_udf
from forgepulse.llm.html_blocks import PageTree
from forgepulse.llm.pruning import PageLayout, infer_node_roles
from forgepulse.llm.urls import extract_host
from forgepulse.workspace import broadcast_if_small, materialize, store

THRESHOLD = 0.5
# Each additional style of a node scales the weight of content versus presentation by this factor.
ATTENUATION = 0.9
# Minimum page count for normalising entropy, since text repeated on only two pages is weak evidence.
MIN_PAGES = 8
# Per-node fields derived from the page's own markup.
MARKUP_FIELDS = ("parents", "roles", "series", "headings")
LAYOUT_SCHEMA = ", ".join(
    ["keys array<bigint>", *(f"{name} array<int>" for name in MARKUP_FIELDS)]
)


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, trust_markup: bool = True
) -> DataFrame:
    """Strip boilerplate from each page's ``html`` and return ``page_id, url, text, n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space. With ``trust_markup``, nodes marked up as menus, adverts, comments and the like, or
    located outside the article, are down-weighted, and the article's own text is kept. Content
    before the heading or after the body (where the site's tree has most of its important text) is
    then also removed. A node exactly at ``threshold`` is kept.

    Null or empty HTML gives empty text. A page without a host is treated as its own site. Every row
    gets a result, but duplicate pages count once in the tree. Empty input gives empty output, and
    other columns are ignored.
    """
    outlines = _build_page_outlines(pages)
    keep_masks = _classify_layout_nodes(
        outlines, _merge_outlines(outlines), threshold, trust_markup
    )
    schema = f"struct<{LAYOUT_SCHEMA}, owners array<int>, texts array<string>>"
    parsed = pages.select(
        "page_id",
        "url",
        _site_key(),
        apply_text_udf(_extract_blocks, schema, "html").alias("page"),
    )
    parsed = parsed.select("page_id", "url", "site", "page.*")
    parsed = parsed.select("page_id", "url", "owners", "texts", _layout_key())
    content_blocks = F.filter(
        "texts", lambda _, index: F.get("is_kept", F.get("owners", index))
    )
    joined = parsed.join(broadcast_if_small(keep_masks), "layout")
    texts = joined.select(
        "page_id", "url", F.array_join(content_blocks, " ").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return the merged trees as ``site, key, n_pages, presentation, content, link_share, chars``."""
    return _merge_outlines(_build_page_outlines(pages))


def _site_key() -> Column:
    host = extract_host("url")
    return F.xxhash64(host, F.when(host == "", F.col("html"))).alias("site")


def _layout_key() -> Column:
    """Hash the site and node structure so that pages with the same layout share a keep mask."""
    return F.unhex(F.md5(F.to_json(F.struct("site", "keys", *MARKUP_FIELDS)))).alias(
        "layout"
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return one outline per distinct page of each site, with text replaced by hashes."""
    fields = "styles array<bigint>, link_chars array<int>, owners array<int>, texts array<bigint>"
    outline = apply_text_udf(
        _extract_outlines,
        f"struct<{LAYOUT_SCHEMA}, {fields}, chars array<int>>",
        "html",
    )
    outlines = pages.select(_site_key(), outline.alias("page")).select("site", "page.*")
    return store(outlines.distinct(), "page-outlines")


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    """Aggregate each node's style and text statistics across the pages of its site."""
    nodes = outlines.select(
        "site", F.inline(F.arrays_zip("keys", "styles", "link_chars"))
    )
    style_stats = nodes.groupBy("site", F.col("keys").alias("key"), "styles").agg(
        F.count("*").alias("n"), F.sum("link_chars").alias("link_chars")
    )
    style_stats = style_stats.select(
        "site", "key", "n", "link_chars", (F.col("n") * F.log("n")).alias("style_order")
    )
    distinct_blocks = F.inline(F.arrays_zip("owners", "texts", "chars"))
    blocks = outlines.select("site", "keys", distinct_blocks)
    text_stats = blocks.groupBy(
        "site", F.get("keys", "owners").alias("key"), "texts"
    ).agg(
        F.sum("chars").alias("chars"),
        (F.sum("chars") * F.log(F.count("*"))).alias("text_spread"),
    )
    by_node = style_stats.unionByName(
        text_stats.drop("texts"), allowMissingColumns=True
    ).groupBy("site", "key")

    n_pages = F.sum("n")
    n_chars = F.coalesce(F.sum("chars"), F.lit(0))
    max_entropy = F.log(F.greatest(n_pages, F.lit(MIN_PAGES)))
    style_entropy = (F.log(n_pages) - F.sum("style_order") / n_pages) / max_entropy
    # A text that appears on k pages is uniformly distributed over them, so its entropy is log k.
    text_entropy = (
        F.coalesce(F.try_divide(F.sum("text_spread"), n_chars), F.lit(0)) / max_entropy
    )
    return materialize(
        by_node.agg(
            n_pages.alias("n_pages"),
            (style_entropy * (1 - F.pow(ATTENUATION, F.count("n")))).alias(
                "presentation"
            ),
            (1 - text_entropy).alias("content"),
            F.least(
                F.sum("link_chars") / F.greatest(n_chars, F.lit(1)), F.lit(1)
            ).alias("link_share"),
            (n_chars / n_pages).alias("chars"),
        )
    )


def _classify_layout_nodes(
    outlines: DataFrame, trees: DataFrame, threshold: float, trust_markup: bool
) -> DataFrame:
    """Return an ``is_kept`` mask per ``layout``, marking the nodes whose text is retained."""
    layouts = outlines.select("site", "keys", *MARKUP_FIELDS).distinct()
    exploded_nodes = F.posexplode(F.arrays_zip("keys", *MARKUP_FIELDS)).alias(
        "number", "node"
    )
    nodes = layouts.select("*", _layout_key()).select("layout", "site", exploded_nodes)
    diversity = 1 - (1 - F.col("content")) * (1 - F.col("presentation"))
    importance = F.round(diversity * (1 - F.col("link_share")), 9).alias("importance")
    scored_node = F.struct(
        "number", *(f"node.{name}" for name in MARKUP_FIELDS), importance, "chars"
    )
    joined = nodes.withColumn("key", F.col("node.keys")).join(trees, ["site", "key"])
    scored_layouts = joined.groupBy("layout").agg(
        F.sort_array(F.collect_list(scored_node)).alias("nodes")
    )

    def prune_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_masks = [
                PageLayout(*(field.values.to_numpy() for field in row)).prune(
                    threshold, trust_markup
                )
                for row in zip(*batch.columns[1:])
            ]
            is_kept = pa.array(keep_masks, pa.list_(pa.bool_()))
            yield pa.record_batch({"layout": batch["layout"], "is_kept": is_kept})

    columns = (f"nodes.{name}" for name in (*MARKUP_FIELDS, "importance", "chars"))
    return scored_layouts.select("layout", *columns).mapInArrow(
        prune_layouts, "layout binary, is_kept array<boolean>"
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_pages(
    markups: pa.Array, extract_fields, **field_types: pa.DataType
) -> pa.StructArray:
    """Parse each page into the ``LAYOUT_SCHEMA`` arrays plus those from ``extract_fields``."""
    rows = []
    for markup in markups.to_pylist():
        page = PageTree(markup)
        keys, parents, series, headings = zip(
            *((node.key, node.parent, node.series, node.heading) for node in page.nodes)
        )
        rows.append(
            (
                keys,
                parents,
                infer_node_roles(page.nodes),
                series,
                headings,
                *extract_fields(page),
            )
        )
    field_types = {
        "keys": pa.int64(),
        **dict.fromkeys(MARKUP_FIELDS, pa.int32()),
        **field_types,
    }
    return pa.array(
        rows, pa.struct({name: pa.list_(dtype) for name, dtype in field_types.items()})
    )


def _extract_outlines(markups: pa.Array) -> pa.StructArray:
    def extract_fields(page: PageTree) -> tuple[list, ...]:
        blocks = list(dict.fromkeys(page.blocks))
        return (
            [_hash_text(" ".join(node.children)) for node in page.nodes],
            [node.link_chars for node in page.nodes],
            [node_index for node_index, _ in blocks],
            [_hash_text(text) for _, text in blocks],
            [len(text) for _, text in blocks],
        )

    int32, int64 = pa.int32(), pa.int64()
    return _parse_pages(
        markups,
        extract_fields,
        styles=int64,
        link_chars=int32,
        owners=int32,
        texts=int64,
        chars=int32,
    )


def _extract_blocks(markups: pa.Array) -> pa.StructArray:
    def extract_fields(page: PageTree) -> tuple[list, ...]:
        return [node_index for node_index, _ in page.blocks], [
            text for _, text in page.blocks
        ]

    return _parse_pages(markups, extract_fields, owners=pa.int32(), texts=pa.string())
