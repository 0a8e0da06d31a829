"""Extract the main text of web pages using per-host wrapper induction.

Each page's DOM tree is aligned with its host's most common tree using simple tree matching. Text
that is constant in a slot across pages is treated as template text. Slots with variable text are
content, and the article is the subtree where that content is concentrated. Menus, ads and comments
also vary, so slots with high link density or boilerplate markup are excluded.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    map_from_entries,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from registrum.llm.support.dom import PROSE_TAGS, Block, Node, Page, assign_slots
from registrum.llm.support.tables import (
    detect_hot_keys,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from registrum.llm.support.texts import as_strings, chunk_bounds, iter_text_chunks
from registrum.llm.url_filter import extract_host
from registrum.operators.joins import lookup_join

# Minimum fraction and number of a host's pages that must share a slot's text for it to be template.
# The minimum is higher inside an article element, since a few articles may quote the same line.
TEMPLATE_MIN_RATIO = 0.8
TEMPLATE_MIN_PAGES = 3
TEMPLATE_MIN_PAGES_IN_ARTICLE = 6

# To bound wrapper size, only include slots with a block on at least this fraction of pages.
KNOWN_SLOT_MIN_RATIO = 0.1

# The article search descends into a child with at least this fraction of its parent's content.
DOMINANT_CONTENT_RATIO = 0.7

_BLOCK_FIELDS = {
    "node": pa.int32(),
    "digest": pa.int64(),
    "chars": pa.int32(),
    "link_chars": pa.int32(),
    "in_article": pa.bool_(),
}
_OUTLINE_TYPE = pa.struct(
    {"shape": pa.string(), "blocks": pa.list_(pa.struct(_BLOCK_FIELDS))}
)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a JSON ``wrapper`` for each ``host`` from all of its pages.

    Pages are deduplicated by text so that a copied article is not mistaken for template text.
    """
    parsed_pages = with_struct_fields(
        pages.select(_host_column(), "html"), _outline_column()
    ).dropna(subset="host")
    pages_by_content = parsed_pages.groupBy(
        "host", xxhash64("blocks.digest").alias("content")
    )
    representative = F.min(struct("shape", "blocks")).alias("page")
    outlines = materialize_stage(
        pages_by_content.agg(representative).select("host", "page.*"), "page-outlines"
    )

    shapes_by_host = outlines.frame.groupBy("host", "shape").count().groupBy("host")
    most_common_shape = F.max(struct("count", "shape"))["shape"].alias("model")
    hosts = materialize_stage(
        shapes_by_host.agg(most_common_shape, F.sum("count").alias("pages")),
        "host-models",
    )
    hot_keys = detect_hot_keys(outlines, "host")
    outlines_with_model = lookup_join(outlines, hosts.frame, ["host"], skew_of=hot_keys)
    slots = arrow_udf(_align_shapes, "array<string>")("shape", "model").alias("slots")
    blocks = outlines_with_model.select("host", "pages", slots, "blocks").select(
        "*", inline("blocks")
    )

    slot_stats = _compute_slot_stats(
        blocks.withColumn("slot", col("slots")[col("node")])
    )
    wrapper = to_json(struct("model", "slots")).alias("wrapper")
    wrappers = materialize_stage(
        hosts.frame.join(slot_stats, "host").select("host", wrapper), "wrappers"
    )
    outlines.discard()
    hosts.discard()
    return wrappers.frame


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text``, inducing wrappers from ``pages`` if none are given.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. ``html`` is parsed in full, even if long or malformed; null
    yields an empty string. Pages without a host or wrapper fall back to their own markup. All rows
    are preserved, including those with null or duplicate ids. If several subtrees tie as the
    article, the first is used.
    """
    wrappers = (
        induce_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    temp_name = unique_column_name(pages, "wrapper")
    hot_keys = detect_hot_keys(pages.select(_host_column()), "host", pages.count())
    pages_with_wrapper = with_lookup(
        pages, temp_name, _host_column(), wrappers, hot_keys
    )
    text = arrow_udf(_extract_text_batches, "string")(
        text_or_empty("html"), col(temp_name)["wrapper"]
    )
    return with_struct_fields(pages_with_wrapper, struct(text.alias("text"))).drop(
        temp_name
    )


@dataclass(frozen=True)
class _SlotStats:
    """A slot's template text digests and mean per-page character counts for its variable text."""

    constants: list[int]
    chars: float
    link_chars: float


def _host_column() -> Column:
    return nullif(extract_host(text_or_empty("url")), lit("")).alias("host")


def _outline_column() -> Column:
    @arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def build_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_chunk in iter_text_chunks(batches):
            yield pa.array(
                [_build_outline(Page(html)) for html in as_strings(html_chunk)],
                _OUTLINE_TYPE,
            )

    return build_outlines(text_or_empty("html"))


def _build_outline(page: Page) -> tuple[str, list[tuple]]:
    blocks = {
        (
            block.node.number,
            _hash_block(block),
            len(block.text),
            block.link_chars,
            block.node.in_article,
        )
        for block in _remove_boilerplate(page)
    }
    return json.dumps(page.nodes[0].shape()), sorted(blocks)


def _hash_block(block: Block) -> int:
    return len(block.text) << 32 | zlib.crc32(block.text.encode())


def _assign_slots_from_json(shape: str, model: str) -> list[str]:
    return assign_slots(json.loads(shape), json.loads(model))


def _align_shapes(shapes: pa.Array, models: pa.Array) -> pa.Array:
    slots = map(
        lru_cache(_assign_slots_from_json), shapes.to_pylist(), models.to_pylist()
    )
    return pa.array(slots, pa.list_(pa.string()))


def _compute_slot_stats(blocks: DataFrame) -> DataFrame:
    """Build a ``slots`` map per ``host`` from each frequent slot to its ``_SlotStats`` fields."""
    sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
    text_stats = blocks.groupBy("host", "pages", "slot", "digest").agg(
        count("*").alias("seen"), F.max("in_article").alias("in_article"), *sums
    )
    min_pages = when(col("in_article"), TEMPLATE_MIN_PAGES_IN_ARTICLE).otherwise(
        TEMPLATE_MIN_PAGES
    )
    is_template = col("seen") >= greatest(min_pages, TEMPLATE_MIN_RATIO * col("pages"))
    means = (
        (F.sum(when(~is_template, col(name)).otherwise(0)) / col("pages")).alias(name)
        for name in ("chars", "link_chars")
    )
    template_digests = collect_list(when(is_template, col("digest"))).alias("constants")
    return (
        text_stats.groupBy("host", "pages", "slot")
        .agg(
            F.sum("seen").alias("blocks"),
            struct(template_digests, *means).alias("statistics"),
        )
        .where(col("blocks") >= KNOWN_SLOT_MIN_RATIO * col("pages"))
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("slot", "statistics"))).alias("slots")
        )
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    parse = lru_cache(json.loads)
    align = lru_cache(_assign_slots_from_json)

    def extract_page_text(html: str, wrapper: str | None) -> str:
        page, stats_by_node = Page(html), {}
        if wrapper:
            model = parse(wrapper)["model"]
            stats_by_slot = parse(wrapper)["slots"]
            node_slots = zip(
                page.nodes, align(json.dumps(page.nodes[0].shape()), model)
            )
            stats_by_node = {
                node: _SlotStats(**stats_by_slot[slot])
                for node, slot in node_slots
                if slot in stats_by_slot
            }
        return "\n".join(
            block.text for block in _select_content_blocks(page, stats_by_node)
        )

    for html_batch, wrappers in batches:
        for bounds in chunk_bounds(html_batch):
            texts = map(
                extract_page_text,
                as_strings(html_batch[bounds]),
                wrappers[bounds].to_pylist(),
            )
            yield pa.array(texts, pa.string())


def _select_content_blocks(
    page: Page, stats_by_node: dict[Node, _SlotStats]
) -> list[Block]:
    """Return the article's non-template blocks, using this page's statistics for unknown slots."""
    blocks = [
        block
        for block in _remove_boilerplate(page)
        if block.node not in stats_by_node
        or _hash_block(block) not in stats_by_node[block.node].constants
    ]
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        chars[block.node] += len(block.text)
        link_chars[block.node] += block.link_chars

    weights = {}
    for node in chars:
        stats = stats_by_node.get(node) or _SlotStats([], chars[node], link_chars[node])
        is_prose = (
            node.tag == "h1" or node.in_article and node.tag in PROSE_TAGS - {"li"}
        )
        if is_prose or 2 * stats.link_chars <= stats.chars:
            weights[node] = stats.chars

    article_nodes = {_find_article_node(page, weights)}
    for node in page.nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    return [
        block
        for block in blocks
        if block.node in article_nodes and block.node in weights
    ]


def _find_article_node(page: Page, weights: dict[Node, float]) -> Node:
    """Find the article element, or else the deepest container with the title and most content."""
    subtree_weights = _subtree_sums(page, weights)
    title_counts = _subtree_sums(
        page, {node: 1 for node in weights if node.tag == "h1"}
    )
    container = page.nodes[0]
    for tag in ("article", "main"):
        tagged_nodes = (node for node in page.nodes if node.tag == tag)
        if candidates := [
            node
            for node in tagged_nodes
            if title_counts[node]
            or 3 * subtree_weights[node] > subtree_weights[container]
        ]:
            container = max(
                candidates,
                key=lambda node: (title_counts[node] > 0, subtree_weights[node]),
            )
            break
    while container.tag != "article" and container.children:
        child = max(container.children.values(), key=subtree_weights.__getitem__)
        excludes_title = title_counts[container] and not title_counts[child]
        if (
            child.tag in PROSE_TAGS
            or excludes_title
            or subtree_weights[child]
            < DOMINANT_CONTENT_RATIO * subtree_weights[container]
        ):
            break
        container = child
    return container


def _remove_boilerplate(page: Page) -> list[Block]:
    """Drop blocks under boilerplate markup, exempting containers with the title and most text."""
    chars = Counter()
    for block in page.blocks:
        chars[block.node] += len(block.text)
    subtree_chars = _subtree_sums(page, chars)
    landmark_counts = _subtree_sums(
        page, {node: 1 for node in page.nodes if node.tag in ("h1", "main")}
    )
    root, excluded_nodes = page.nodes[0], set()
    for node in page.nodes:
        is_page_container = (
            0 < landmark_counts[node] == landmark_counts[root]
            and 2 * subtree_chars[node] > subtree_chars[root]
        )
        if node.parent in excluded_nodes or node.is_furniture and not is_page_container:
            excluded_nodes.add(node)
    return [block for block in page.blocks if block.node not in excluded_nodes]


def _subtree_sums(page: Page, node_values: dict[Node, float]) -> dict[Node, float]:
    sums = dict.fromkeys(page.nodes, 0) | dict(node_values)
    for node in page.nodes[:0:-1]:
        sums[node.parent] += sums[node]
    return sums
