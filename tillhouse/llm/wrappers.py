"""Extract the main text of web pages using per-host wrapper induction.

The most common shape among a host's pages is its template (``model``). Each page is aligned to the template and
casts a vote for each text block in each slot. Constant blocks are boilerplate, and the subtree where the variable
text is concentrated is the main content. Votes are counted with a regular aggregation over all pages, so very large
hosts do not cause skew, and no task compares more than two pages at a time.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.dom import Node, parse_page, get_tag
from tillhouse.llm.trees import (
    Shape,
    match_trees,
    outline,
    shape_from_json,
    shape_to_json,
)
from tillhouse.llm.urls import url_host
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

CONTAINER_TAGS = set("center div form section table td tr".split())
_CONTENT_SHARE = 0.8
_MENU_LINK_SHARE = 0.6
_TARGET_TEMPLATE_SLOTS = 400
_NO_SLOT = -1
# A few articles on a small site may share a line, so article prose needs more pages to count as boilerplate.
_MIN_PAGES_FOR_PROSE_BOILERPLATE = 10
_VOTES_SCHEMA = "array<struct<slot int, digest long, chars long>>"
_ARROW_VOTES_TYPE = pa.list_(
    pa.struct([("slot", pa.int32()), ("digest", pa.int64()), ("chars", pa.int64())])
)


def _hash_block(block: Node) -> int:
    return xxh64_intdigest(block.text) >> 1


def _count_non_link_chars(blocks: Sequence[Node]) -> int:
    return sum(max(0, len(block.text) - block.link_chars) for block in blocks)


def _parse_outline(html: pa.Scalar) -> tuple[Shape, list[list[Node]]]:
    return outline(parse_page(html.as_py().decode(errors="replace")))


def _align_to_template(shape: str, model: str) -> dict[int, int]:
    return dict(match_trees(shape_from_json(shape), shape_from_json(model)))


def _generate_slot_votes(
    slots: Sequence[Sequence[Node]],
) -> Iterator[tuple[int, int | None, int]]:
    """Yield ``(slot, digest, chars)`` for each distinct block of a page, plus a per-slot total with a null digest."""
    for slot, blocks in enumerate(slots):
        if chars_by_digest := {
            _hash_block(block): _count_non_link_chars([block]) for block in blocks
        }:
            yield slot, None, sum(chars_by_digest.values())
            yield from (
                (slot, digest, chars) for digest, chars in chars_by_digest.items()
            )


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, sizes, votes = [], [], []
        for shape, slots in map(_parse_outline, batch["html"]):
            shapes.append(shape_to_json(shape))
            sizes.append(shape.size)
            votes.append(list(_generate_slot_votes(slots)))
        columns = [
            pa.array(shapes, pa.string()),
            pa.array(sizes, pa.int32()),
            pa.array(votes, _ARROW_VOTES_TYPE),
        ]
        yield pa.record_batch(
            [batch["host"], *columns], ["host", "shape", "size", "votes"]
        )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot_maps = list(
            map(
                _align_to_template,
                batch["shape"].to_pylist(),
                batch["model"].to_pylist(),
            )
        )
        yield batch.select(["host", "shape"]).append_column(
            "twins", pa.array(slot_maps, pa.map_(pa.int32(), pa.int32()))
        )


def _aggregate_slot_votes(
    votes_df: DataFrame, min_pages: int, constant_share: float
) -> DataFrame:
    counts_df = materialize(
        votes_df.groupBy("host", "slot", "digest")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
        .filter(isnull("digest") | (col("pages") >= min_pages))
    )
    totals_df = (
        counts_df.filter(isnull("digest"))
        .drop("digest")
        .toDF("host", "slot", "all_pages", "all_chars")
    )
    is_constant = isnotnull("digest") & (
        col("pages") >= constant_share * col("all_pages")
    )
    variable_chars = col("all_chars") - F.sum(
        when(is_constant, col("chars")).otherwise(0)
    )
    return (
        lookup(counts_df, totals_df, ["host", "slot"])
        .groupBy(*totals_df.columns)
        .agg(
            map_from_entries(
                collect_list(when(is_constant, struct("digest", "pages")))
            ).alias("constants"),
            (variable_chars / col("all_pages")).alias("chars"),
        )
    )


def induce_wrappers(
    pages_df: DataFrame,
    min_pages: int = 3,
    constant_share: float = 0.8,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each ``host`` with its template shape (``model``) and text statistics for the template's ``slots``.

    A block is constant if it appears in a slot on at least ``min_pages`` pages and at least ``constant_share`` of
    the pages that populate that slot. For each slot, ``constants`` maps constant block digests to page counts, and
    ``chars`` is the mean length of the remaining non-link text. Pages are deduplicated, so an article served under
    many URLs is not mistaken for boilerplate. Pages without a host get no wrapper.
    """
    html_df = pages_df.select(
        url_host(url_col).alias("host"),
        null_to_empty(html_col).cast("binary").alias("html"),
    )
    outlines_df = materialize(
        html_df.filter(col("host") != "")
        .mapInArrow(
            _outline_batches,
            f"host string, shape string, size int, votes {_VOTES_SCHEMA}",
        )
        .distinct()
    )
    # Break frequency ties in favor of larger shapes, which cover more of the template, until extra size only adds cost.
    rank_key = struct(
        "count", least("size", lit(_TARGET_TEMPLATE_SLOTS)), -col("size"), "shape"
    )
    shapes_df = outlines_df.groupBy("host", "shape", "size").count()
    templates_df = materialize(
        shapes_df.groupBy("host").agg(F.max(rank_key)["shape"].alias("model"))
    )
    aligned_df = lookup(shapes_df, templates_df, "host").mapInArrow(
        _align_batches, "host string, shape string, twins map<int, int>"
    )
    votes_df = (
        lookup(outlines_df, aligned_df, ["host", "shape"])
        .select("host", "twins", inline("votes"))
        .withColumn("slot", col("twins")[col("slot")])
        .filter(isnotnull("slot"))
    )
    slots = collect_list(struct("slot", "constants", "chars")).alias("slots")
    return (
        _aggregate_slot_votes(votes_df, min_pages, constant_share)
        .groupBy("host")
        .agg(slots)
        .join(templates_df, "host")
    )


class _Element(NamedTuple):
    """A subtree of a page's shape, rooted at ``slot``."""

    slot: int
    shape: Shape

    @property
    def tag(self) -> str:
        return get_tag(self.shape.label)

    def holds(self, slot: int) -> bool:
        return 0 <= slot - self.slot < self.shape.size

    def children(self) -> list["_Element"]:
        return list(
            map(_Element, self.shape.child_slots(self.slot), self.shape.children)
        )

    def with_descendants(self) -> Iterator["_Element"]:
        yield self
        for child in self.children():
            yield from child.with_descendants()


def _find_longest_run_slot(
    slots: Sequence[Sequence[Node]], weights: Sequence[float]
) -> int:
    """Return the slot with the most text per contiguous run, or ``_NO_SLOT`` if its runs are all single blocks.

    Replies and teasers may contain more text than the article, but names and dates split them into short runs.
    """
    run_counts = [
        1 + sum(b.place != a.place + 1 for a, b in pairwise(blocks)) for blocks in slots
    ]
    best_slot = max(
        range(len(slots)), key=lambda slot: weights[slot] / run_counts[slot]
    )
    return best_slot if len(slots[best_slot]) > run_counts[best_slot] else _NO_SLOT


def _find_content_root(
    page: _Element, weights: Sequence[float], longest_run_slot: int
) -> _Element:
    """Return a plausible ``article`` or ``main`` element, or else the innermost one with most of the variable text.

    An element containing both the headline and the longest run is treated as the article. Its weight is compared
    only with siblings that could continue it, meaning those with their own paragraphs or a subheading.
    """
    prefix_sums = list(accumulate(weights, initial=0))

    def get_weight(element: _Element) -> float:
        return (
            prefix_sums[element.slot + element.shape.size] - prefix_sums[element.slot]
        )

    def find_by_tag(tag: str, subtree: _Element) -> list[_Element]:
        return [
            element
            for element in subtree.with_descendants()
            if element.tag == tag and get_weight(element)
        ]

    def is_prose(element: _Element) -> bool:
        return any(node.tag == "p" for node in (element, *element.children())) or bool(
            find_by_tag("h2", element)
        )

    headline_slot = min(
        (element.slot for element in find_by_tag("h1", page)), default=_NO_SLOT
    )
    for tag in ("article", "main"):
        if semantic_roots := [
            node
            for node in find_by_tag(tag, page)
            if node.holds(headline_slot) or 2 * get_weight(node) > prefix_sums[-1]
        ]:
            return max(semantic_roots, key=get_weight)

    root = page
    while children := root.children():
        articles = [
            child
            for child in children
            if child.holds(headline_slot) and child.holds(longest_run_slot)
        ]
        best = max(articles or children, key=get_weight)
        candidates = [
            child
            for child in children
            if child is best or not articles or is_prose(child)
        ]
        is_dominant = get_weight(best) >= _CONTENT_SHARE * sum(
            map(get_weight, candidates)
        )
        excludes_headline = root.holds(headline_slot) and not best.holds(headline_slot)
        has_sibling_prose = headline_slot == _NO_SLOT and any(
            child.shape.label == "p" for child in children
        )
        if (
            best.tag not in CONTAINER_TAGS
            or not is_dominant
            or excludes_headline
            or has_sibling_prose
        ):
            break
        root = best
    return root


def _extract_page_text(
    shape: Shape, slots: list[list[Node]], slot_stats: dict[int, dict]
) -> str:
    """Extract a page's main text, using the host wrapper's statistics for the slots that have them."""
    page = _Element(0, shape)
    articles = (
        element for element in page.with_descendants() if element.tag == "article"
    )
    article_children = (child for article in articles for child in article.children())
    prose_slots = {
        child.slot + 1 for child in article_children if child.shape.label in ("h1", "p")
    }
    weights = [_count_non_link_chars(blocks) for blocks in slots]
    for slot, stats in slot_stats.items():
        constants, min_pages = dict(stats["constants"]), (
            _MIN_PAGES_FOR_PROSE_BOILERPLATE if slot in prose_slots else 1
        )
        if constants:
            slots[slot] = [
                block
                for block in slots[slot]
                if constants.get(_hash_block(block), 0) < min_pages
            ]
        weights[slot] = stats["chars"] or _count_non_link_chars(slots[slot])

    root = _find_content_root(page, weights, _find_longest_run_slot(slots, weights))
    blocks = [
        block
        for blocks in slots[root.slot : root.slot + root.shape.size]
        for block in blocks
    ]
    if root.tag != "article":
        blocks = [
            block
            for block in blocks
            if block.link_chars <= _MENU_LINK_SHARE * len(block.text)
        ]
    return "\n".join(
        block.text for block in sorted(blocks, key=lambda block: block.place)
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    cached_align = lru_cache(1024)(_align_to_template)
    for batch in batches:
        texts = []
        for (shape, slots), model, host_stats in zip(
            map(_parse_outline, batch["html"]), batch["model"], batch["slots"]
        ):
            slot_map = (
                cached_align(shape_to_json(shape), model.as_py())
                if model.is_valid
                else {}
            )
            template_stats = {
                entry["slot"]: entry for entry in host_stats.as_py() or ()
            }
            slot_stats = {
                slot: template_stats[template_slot]
                for slot, template_slot in slot_map.items()
                if template_slot in template_stats
            }
            texts.append(_extract_page_text(shape, slots, slot_stats))
        yield pa.record_batch(
            [batch["id"], batch["url"], pa.array(texts, pa.string())], names
        )


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and main ``text``: its content blocks in document order, joined by newlines.

    ``wrappers_df`` from :func:`induce_wrappers` can be reused for later crawls; by default, wrappers are induced from
    ``pages_df``. Pages with a null URL or no wrapper for their host are extracted from their own markup alone. Null
    or empty HTML produces empty text, and HTML is never truncated, whatever its length or depth. Duplicate rows and
    null ids each produce a row, empty input produces none, and other columns are dropped.
    """
    if wrappers_df is None:
        wrappers_df = materialize(
            induce_wrappers(pages_df, url_col=url_col, html_col=html_col)
        )
    html_df = pages_df.select(
        id_col, url_col, url_host(url_col), null_to_empty(html_col).cast("binary")
    )
    schema = pages_df.select(id_col, url_col, lit("").alias("text")).schema.toNullable()
    joined_df = lookup(
        html_df.toDF("id", "url", "host", "html"), wrappers_df, "host", "left"
    )
    return joined_df.mapInArrow(
        partial(_extract_text_batches, names=schema.names), schema
    )
