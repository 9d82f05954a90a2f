"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Each host's pages are sorted by path, so pages from the same section and template are adjacent. The text lines of
neighbouring pages are aligned by longest common subsequence (LCS), and aligned lines are removed as boilerplate.

Lines normally match on text. Menus, adverts and footers often change wording between pages, so links and short
non-prose lines outside the body match on their template slot instead.

Semantic markup, when present, corrects two kinds of error. User comments and boilerplate missing from the neighbour
never align, so they are removed if their elements identify them. Two articles can share a paragraph by chance, so
plain paragraphs inside an ``<article>`` are always kept.
"""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    first,
    get,
    md5,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from matchlake.llm.arrays import from_list_array, to_list_array
from matchlake.llm.html_lines import ARTICLE, MAIN, UNMARKED, Line, extract_text_lines
from matchlake.llm.steps import settle
from matchlake.llm.text import make_text_udf
from matchlake.llm.urls import extract_host, extract_path
from matchlake.operators.joins import attach
from matchlake.operators.ordered import Ordering, previous_row
from matchlake.sources.scratch import release_materialized

# Minimum fraction of the non-boilerplate text that a marked-up region must contain to be treated as the article.
MIN_MARKED_FRACTION = 0.1
# A slot with more non-link characters than this may contain content, so its lines match on text only.
SHORT_SLOT_CHARS = 400


def _lcs_prefix_lengths(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``ours`` and each prefix of ``theirs``."""
    lengths = np.zeros(len(theirs) + 1, np.int32)
    for key in ours:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (theirs == key))
        )
    return lengths


def aligned(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Return a mask of the entries of ``ours`` in an LCS with ``theirs``, using linear space (Hirschberg, 1975)."""
    common_keys = set(ours.tolist()).intersection(theirs.tolist())
    mask = np.array([key in common_keys for key in ours.tolist()], bool)
    ours, theirs = (
        ours[mask],
        theirs[np.array([key in common_keys for key in theirs.tolist()], bool)],
    )
    if len(ours) > 1 and not np.array_equal(ours, theirs):
        head, tail = np.array_split(ours, 2)
        split_index = np.argmax(
            _lcs_prefix_lengths(head, theirs)
            + _lcs_prefix_lengths(tail[::-1], theirs[::-1])[::-1]
        )
        mask[mask.copy()] = np.concatenate(
            [aligned(head, theirs[:split_index]), aligned(tail, theirs[split_index:])]
        )
    return mask


def _flag_slot_matched_lines(lines: list[Line]) -> list[bool]:
    """Flag links and short non-prose lines outside the *body*, the group of sibling blocks with the most text."""
    chars_by_slot = Counter()
    chars_by_parent = Counter()
    for text, is_link, block in lines:
        num_chars = 0 if is_link else len(text)
        chars_by_slot[block.slot] += num_chars
        chars_by_parent[block.parent_slot] += num_chars
    body_slot = max(chars_by_parent, key=chars_by_parent.get, default=None)
    body_indices = [
        index for index, line in enumerate(lines) if line.block.parent_slot == body_slot
    ]
    return [
        not (body_indices[0] <= index <= body_indices[-1] or block.zone == ARTICLE)
        and (
            is_link
            or (not block.is_prose and chars_by_slot[block.slot] <= SHORT_SLOT_CHARS)
        )
        for index, (_, is_link, block) in enumerate(lines)
    ]


def _build_alignment_keys(lines: list[Line]) -> tuple[list[int], list[int]]:
    """Return a page's alignment keys and the index of each line's key.

    Consecutive lines that match on the same slot share one key, so that menus of different lengths align fully.
    """
    keys, key_indices = [], []
    for line, match_on_slot in zip(lines, _flag_slot_matched_lines(lines)):
        key = (
            line.block.slot if match_on_slot else zlib.crc32(line.text.encode())
        ) - 2**31
        if not match_on_slot or keys[-1:] != [key]:
            keys.append(key)
        key_indices.append(len(keys) - 1)
    return keys, key_indices


def _batch_alignment_keys(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            _build_alignment_keys(extract_text_lines(page or ""))[0]
            for page in pages.to_pylist()
        ],
        pa.list_(pa.int32()),
    )


def _flag_shared_lines(outlines: pa.Array, neighbours: pa.Array) -> pa.Array:
    (keys, offsets), (neighbour_keys, neighbour_offsets) = from_list_array(
        outlines
    ), from_list_array(neighbours)
    masks = map(
        aligned,
        np.split(keys, offsets[1:-1]),
        np.split(neighbour_keys, neighbour_offsets[1:-1]),
    )
    return to_list_array(np.concatenate(list(masks)), offsets)


def _get_candidate_lines(
    lines: list[Line], use_markup: bool
) -> list[tuple[int, str, bool]]:
    """Return (alignment key index, text, always-keep flag) for each line that the markup does not exclude."""
    indexed_lines = zip(_build_alignment_keys(lines)[1], lines)
    if not use_markup:
        return [(key_index, line.text, False) for key_index, line in indexed_lines]
    chars_by_min_zone = {
        zone: sum(len(line.text) for line in lines if line.block.zone >= zone)
        for zone in (ARTICLE, MAIN, UNMARKED)
    }
    min_zone = next(
        zone
        for zone, num_chars in chars_by_min_zone.items()
        if num_chars >= MIN_MARKED_FRACTION * chars_by_min_zone[UNMARKED]
    )
    return [
        (
            key_index,
            text,
            block.zone == ARTICLE
            and block.is_prose
            and not (block.has_class or is_link),
        )
        for key_index, (text, is_link, block) in indexed_lines
        if block.zone == ARTICLE or (block.zone >= min_zone and not is_link)
    ]


def _common_path_depth(path: Column, other_path: Column) -> Column:
    """Return the number of leading segments that two paths share."""
    segment_matches = zip_with(
        split(path, "/"),
        split(other_path, "/"),
        lambda ours, theirs: ours.eqNullSafe(theirs),
    )
    return array_position(array_append(segment_matches, False), False) - 1


def _detect_template_lines(pages: DataFrame) -> DataFrame:
    """Flag template lines in ``shared`` for each ``page`` with a usable neighbour. Only line hashes are shuffled."""
    outlines = settle(
        pages.filter("host != ''")
        .select(
            "host",
            "page",
            extract_path("url").alias("path"),
            make_text_udf(_batch_alignment_keys, "array<int>")("html").alias("lines"),
        )
        .groupBy("host", "page")
        .agg(F.min("path").alias("path"), first("lines").alias("lines"))
    )
    path_ordering = Ordering(["host"], ["path", "page"])
    sliced = path_ordering.slice(outlines.filter(size("lines") > 0))
    with_previous = path_ordering.look_back(
        sliced, before=previous_row("page", "path", "lines")
    )
    pairs = (
        with_previous.dropna(subset="before")
        .withColumn("nearness", _common_path_depth(col("path"), col("before.path")))
        .selectExpr(
            "nearness",
            "stack(2, page, lines, before.lines, before.page, before.lines, lines) AS (page, a, b)",
        )
    )
    alignments = settle(
        pairs.select(
            "page",
            "nearness",
            arrow_udf(_flag_shared_lines, "array<boolean>")("a", "b").alias("shared"),
        )
    )
    # Skip neighbours that share no lines (a different template) or every line (a duplicate).
    valid_alignments = alignments.filter(array_max("shared") & ~array_min("shared"))
    alignment = struct("nearness", "shared")
    page_alignments = valid_alignments.groupBy("page").agg(
        F.max(alignment).alias("near"), F.min(alignment).alias("far")
    )
    shared_with_both = zip_with("near.shared", "far.shared", lambda x, y: x & y)
    is_tie = col("near.nearness") == col("far.nearness")
    template_flags = settle(
        page_alignments.select(
            "page",
            when(is_tie, shared_with_both)
            .otherwise(col("near.shared"))
            .alias("shared"),
        )
    )
    for intermediate_df in (outlines, sliced, alignments):
        release_materialized(intermediate_df)
    return template_flags


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Replace ``html`` with ``text``, the newline-joined content lines, in each (``url``, ``html``, ...) row.

    Each page is compared with whichever of its two neighbours in path order shares more leading path segments. On a
    tie, a line is removed only if both neighbours contain it. Duplicate pages and duplicate rows count as one page
    and get the same text. A page with no host, or the only page on its host, is filtered by markup alone. Null HTML
    produces empty text. Set ``use_markup=False`` to rely on diffing only.
    """

    def parse_candidate_lines(batch: pa.Array) -> pa.Array:
        candidates = [
            _get_candidate_lines(extract_text_lines(page or ""), use_markup)
            for page in batch.to_pylist()
        ]
        return pa.array(
            candidates,
            pa.list_(
                pa.struct({"number": "int32", "text": "string", "certain": "bool"})
            ),
        )

    passthrough_columns = [
        name for name in pages.columns if name.lower() not in ("html", "text")
    ]
    page_key = unhex(md5(concat_ws("/", extract_host("url"), "html"))).alias("page")
    keyed_pages = pages.select(
        page_key,
        extract_host("url").alias("host"),
        "url",
        "html",
        struct("*").alias("row"),
    )
    candidate_lines = make_text_udf(
        parse_candidate_lines,
        "array<struct<number: int, text: string, certain: boolean>>",
    )("html")
    parsed_pages = keyed_pages.select(
        "page",
        col("row").dropFields("html", "text").alias("row"),
        candidate_lines.alias("lines"),
    )
    content_lines = F.filter(
        "lines",
        lambda line: line.certain | ~get("shared", line.number).eqNullSafe(True),
    )
    return attach(parsed_pages, _detect_template_lines(keyed_pages), ["page"]).select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        array_join(content_lines["text"], "\n").alias("text")
    )
