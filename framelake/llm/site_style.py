"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's DOMs are merged into one tree, stored as a table with one row per node. Parts that
repeat across pages are template, and parts that vary are content. Each node gets two entropy-based
scores, using the site's page count as the logarithm base:

- *presentation*: the entropy of its child layouts;
- *content*: one minus the mean entropy of its text blocks' distributions over pages.

Entropy cannot distinguish reader comments or rotating ads from an article, and gives no signal for
single-page sites. Importance is therefore also scaled by the fraction of the node's text that is
neither a link nor marked up as boilerplate (see ``dom``). If a site's main node contains its own
title, neighboring branches are excluded from the article.

Pages are parsed once. All counts use two-stage aggregation, so no task processes an entire site.
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns, dom, urls
from framelake.operators.joins import join_skewed_groups

# Decay factor applied to a node's content weight for each additional layout.
ATTENUATION = 0.9

# Fully repeated text still counts as main content if it is this many times longer than the rest.
_BULK_FACTOR = 10

# An element's position relative to the elements on its page that look like a complete article.
_BESIDE_STORY, _NO_STORY, _IN_STORY = -1, 0, 1

_ELEMENT_FIELDS = {
    "label": pa.string(),
    **dict.fromkeys(["node", "parent", "style", "place"], pa.int64()),
}
_BLOCK_FIELDS = {"node": pa.int64(), "text": pa.string(), "plain": pa.float64()}
_PAGE_ARROW_TYPE = pa.struct(
    {
        "elements": pa.list_(pa.struct(_ELEMENT_FIELDS)),
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
    }
)
_PAGE_SCHEMA = """struct<
    elements array<struct<label string, node long, parent long, style long, place long>>,
    blocks array<struct<node long, text string, plain double>>>"""


def extract_main_text(pages: DataFrame, min_importance: float = 0.6) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``.

    A branch is pruned if its importance is below ``min_importance`` times that of the site's main
    node. The remaining blocks are joined with blank lines, with whitespace collapsed and character
    references decoded in each.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Pages
    without a host are grouped into one site. Each input row produces one output row, but duplicate
    articles count once in the tree so they are not mistaken for template. Other columns are not
    read.
    """
    parsed = _parse(pages)
    tree = _build_style_tree(parsed, min_importance)

    # Pages with the same nodes share a layout. Most sites have few, so this join side is small.
    nodes = F.sort_array(F.array_distinct("blocks.node"))
    parsed = parsed.withColumn("layout", F.xxhash64("site", nodes))
    layouts = parsed.groupBy("layout", "site", nodes.alias("nodes")).count()
    layout_nodes = storage.materialize(
        layouts.withColumn("node", F.explode("nodes")).drop("nodes")
    )
    layouts_per_node = layout_nodes.groupBy("site", "node").agg(
        F.count("*").alias("members")
    )
    content_nodes = layouts_per_node.join(tree.filter("kept"), ["site", "node"], "semi")
    content_nodes_by_layout = (
        join_skewed_groups(layout_nodes, content_nodes, ["site", "node"], "layout")
        .groupBy("layout", F.col("count").alias("members"))
        .agg(F.collect_list("node").alias("kept_nodes"))
    )

    main_blocks = F.filter(
        "blocks", lambda block: F.array_contains("kept_nodes", block["node"])
    )
    joined = join_skewed_groups(
        parsed, content_nodes_by_layout, ["layout"], "page_id", "left"
    )
    return joined.select(
        "page_id", "url", F.array_join(main_blocks["text"], "\n\n").alias("text")
    )


def style_tree(pages: DataFrame, min_importance: float = 0.6) -> DataFrame:
    """Return each site's merged style tree, for inspecting why text was kept or removed.

    Each row has ``site``, ``node``, ``parent``, ``label``, a ``pages`` count, the ``presentation``,
    ``content`` and ``importance`` scores, and a ``kept`` flag for the node's own text.
    """
    return _build_style_tree(_parse(pages), min_importance)


def _parse(pages: DataFrame) -> DataFrame:
    page = columns.map_texts(
        pages.sparkSession, partial(_parse_pages), _PAGE_SCHEMA, "html"
    )
    site = urls.host(F.col("url")).alias("site")
    return storage.materialize(
        pages.select("page_id", "url", site, F.inline(F.array(page)))
    )


def _build_style_tree(parsed: DataFrame, min_importance: float) -> DataFrame:
    nodes = storage.materialize(_count_node_variants(parsed))
    node_count = F.count("*").alias("members")
    site_sizes = nodes.groupBy("site").agg(
        node_count, F.max("pages").alias("site_pages")
    )

    def normalize(entropy_col: str) -> Column:
        return F.coalesce(F.try_divide(entropy_col, F.log("site_pages")), F.lit(0.0))

    content = 1 - normalize("text_entropy")
    presentation = normalize("style_entropy")
    layout_weight = 1 - F.pow(F.lit(ATTENUATION), F.col("styles") - 1)
    diversity = content + (1 - content) * layout_weight * presentation
    plain_share = F.coalesce(F.try_divide("plain_chars", "chars"), F.lit(0.0))
    scores = {
        "presentation": F.round(presentation, 9),
        "content": F.round(content, 9),
        "importance": F.round(plain_share * diversity, 9),
        "information": F.round(
            F.col("plain_chars") * (diversity + 1 / _BULK_FACTOR), 3
        ),
    }
    nodes = storage.materialize(
        join_skewed_groups(nodes, site_sizes, ["site"], "node").withColumns(scores)
    )

    main_node = F.max(F.struct("information", "importance", "place"))
    main_nodes = nodes.groupBy("site").agg(node_count, main_node.alias("main"))
    is_important = F.col("importance") >= min_importance * F.col("main.importance")
    is_aside = (F.col("main.place") == _IN_STORY) & (F.col("place") == _BESIDE_STORY)
    return join_skewed_groups(nodes, main_nodes, ["site"], "node").select(
        *(
            "site",
            "node",
            "parent",
            "label",
            "pages",
            "presentation",
            "content",
            "importance",
        ),
        (is_important & ~is_aside & (F.col("plain_chars") > 0)).alias("kept"),
    )


def _count_node_variants(parsed: DataFrame) -> DataFrame:
    """Count pages per layout and text block, then aggregate the counts by site and node."""
    style_features = """transform(elements, e -> struct(
        e.node, e.style AS feature, 0 AS chars, 0D AS plain, e.parent, e.label, e.place))"""
    text_features = """array_distinct(transform(blocks, b -> struct(
        b.node, xxhash64(b.text) AS feature, length(b.text) AS chars, b.plain,
        bigint(NULL) AS parent, string(NULL) AS label, bigint(NULL) AS place)))"""
    page_features = parsed.selectExpr(
        "site", f"concat({style_features}, {text_features}) AS features"
    )
    article_hash = F.expr("xxhash64(sort_array(filter(features, f -> f.plain > 0)))")
    distinct_pages = page_features.groupBy("site", article_hash).agg(
        F.min("features").alias("features")
    )
    features = distinct_pages.select("site", F.inline("features"))
    features = features.groupBy(features.columns).agg(F.count("*").alias("pages"))

    n_pages = F.col("pages")
    is_style = F.col("label").isNotNull()
    n_style_pages = F.when(is_style, n_pages)
    n_chars = n_pages * F.col("chars")
    mean_log_pages = F.sum(n_style_pages * F.log(n_pages)) / F.sum(n_style_pages)
    return features.groupBy("site", "node").agg(
        F.max("parent").alias("parent"),
        F.max("label").alias("label"),
        F.max("place").alias("place"),
        F.sum(n_style_pages).alias("pages"),
        F.count_if(is_style).alias("styles"),
        (F.log(F.sum(n_style_pages)) - mean_log_pages).alias("style_entropy"),
        F.try_divide(F.sum(n_chars * F.log(n_pages)), F.sum(n_chars)).alias(
            "text_entropy"
        ),
        F.sum(n_chars).alias("chars"),
        F.sum(n_chars * F.col("plain")).alias("plain_chars"),
    )


def _parse_pages(markups: pa.Array) -> pa.Array:
    return pa.array(
        [_flatten(dom.Page(markup)) for markup in markups.to_pylist()], _PAGE_ARROW_TYPE
    )


def _flatten(page: dom.Page) -> tuple[list[tuple], list[tuple]]:
    """Flatten a page into element and text block rows.

    Node ids are hashes of element paths, so identical paths merge across pages. If a page marks up
    its main content, all text outside it is treated as boilerplate.
    """
    declares_content = any(block.element.is_content for block in page.blocks)
    root_position = (
        _BESIDE_STORY
        if any(element.is_story for element in page.elements)
        else _NO_STORY
    )
    node_ids = {}
    positions = {None: root_position}
    elements = []
    for element in page.elements:
        parent = node_ids.get(element.parent)
        node = node_ids[element] = _hash(
            f"{declares_content}/{root_position}/{parent}/{element.label}"
        )
        position = positions[element] = (
            _IN_STORY if element.is_story else positions[element.parent]
        )
        elements.append(
            (element.label, node, parent, _hash(" ".join(element.layout)), position)
        )

    blocks = []
    for block in page.blocks:
        element = block.element
        may_be_content = (
            element.is_content if declares_content else not element.is_furniture
        )
        blocks.append(
            (node_ids[element], block.text, may_be_content * block.unlinked_share)
        )
    return elements, blocks


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
