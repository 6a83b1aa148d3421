"""Extract the main text of web pages, using a suffix array to detect each host's boilerplate.

The token streams of a host's pages are concatenated and their suffixes sorted. Adjacent suffixes
with a long common prefix identify a substring shared by those pages. Blocks covered by such
substrings are removed as boilerplate, and the unique text between them is kept. Markup that
identifies an article or page chrome is also used, since repetition alone would keep a one-off ad
and remove a republished article.

Large hosts are split into shards of bounded size. Spark sums the per-shard page counts for each
substring and sends the total back to the shards that contain it, so results do not depend on the
sharding. The totals give each page's number of exact or near duplicates. A second aggregation
weights each of n duplicates by 1/n, which gives each substring's deduplicated page count.

If every page of a host has article markup, only the site template can be removed. Each shard then
emits as candidates the substrings whose page frequency is at least half of ``template_share``, and
only those are counted. This has no false negatives: unreported occurrences total less than half of
that share of the host's pages, so at least the other half is reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
)

from epiledger.llm.batches import slice_by_bytes
from epiledger.llm.corpus import materialize, text_or_empty
from epiledger.llm.html_blocks import ARTICLE, FURNITURE, extract_blocks
from epiledger.llm.sequences import spread, token_hashes, window_hashes

_HOST_PATTERN = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SHARD_KEY = ["host", "shards", "shard"]
# The null substring is a sentinel that counts every page. It is only emitted for hosts that have a
# page without article markup.
_COUNTS_SCHEMA = (
    "host string, shards int, shard int, host_pages long, substring long, pages long"
)
_TEXT_SCHEMA = "page_id long, url string, text string"
# Fixed-point weight of a page with no duplicates. Integers keep sums independent of row order.
_PAGE_WEIGHT_SCALE = 2**32


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a repeated block as boilerplate.

    Attributes:
        min_tokens: Length of a repeated substring, counting words and block-start tokens.
        min_cover: Minimum fraction of a block's words that repeated substrings must cover.
        min_pages: Deduplicated page count that marks boilerplate on a host of any size.
        min_share: Alternative threshold for small hosts, as a fraction of their deduplicated page
            count. At least two pages are always required.
        template_share: Minimum fraction of the host's pages for a block inside article markup.
        template_pages: Minimum page count for a substring inside article markup.
        min_own_share: Minimum fraction of a page's words, including the template, that must be
            unique for it not to be a near duplicate. Over half of its non-template words must
            also be unique.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    min_share: float = 0.1
    template_share: float = 0.8
    template_pages: int = 5
    min_pages: int = 4
    min_own_share: float = 0.2

    def pages_for_boilerplate(self, distinct_pages: int) -> float:
        return min(self.min_pages, max(2, self.min_share * distinct_pages))

    def pages_for_template(self, host_pages: int) -> float:
        return max(self.template_pages, self.template_share * host_pages)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_bytes: int = 2**22,
    shard_pages: int = 512,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Blocks are joined by newlines, with character references decoded and whitespace collapsed.
    Null or empty HTML produces empty text. Pages whose URL is null or has no host are classified
    by markup alone. Each input row produces one output row, even with a null or duplicate id. Exact
    and near duplicates of a page count once and keep their article text. Other columns are dropped.
    """
    single_shard_df, multi_shard_df = _parse_and_shard_pages(
        pages, shard_bytes, shard_pages
    )

    def apply_per_shard(
        substrings_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = multi_shard_df.groupBy(*_SHARD_KEY).cogroup(
            substrings_df.groupBy(*_SHARD_KEY)
        )
        return cogrouped.applyInArrow(
            lambda shard, substrings: func(shard, substrings, rule), schema
        )

    def sum_across_shards(counts_df: DataFrame, column: str) -> DataFrame:
        # Each window partition has at most one row per shard, however frequent the substring is.
        total = F.sum(column).over(Window.partitionBy("substring", "host"))
        return counts_df.withColumn(column, total)

    candidates_df = (
        multi_shard_df.groupBy(*_SHARD_KEY)
        .applyInArrow(
            lambda shard: _find_template_candidates(shard, rule), _COUNTS_SCHEMA
        )
        .groupBy("host", "shards", "host_pages", "substring")
        .agg((F.sum("pages") / col("host_pages")).alias("share"))
        .filter(col("substring").isNull() | (col("share") >= rule.template_share / 2))
        .withColumn("shard", explode(sequence(lit(1), "shards")))
    )
    repeated_df = sum_across_shards(
        apply_per_shard(candidates_df, _count_candidate_pages, _COUNTS_SCHEMA), "pages"
    ).filter("pages > 1")
    weighted_df = sum_across_shards(
        apply_per_shard(
            repeated_df, _compute_substring_weights, f"{_COUNTS_SCHEMA}, weight long"
        ),
        "weight",
    )
    texts_df = single_shard_df.groupBy(*_SHARD_KEY).applyInArrow(
        lambda shard: _extract_single_shard_host(shard, rule), _TEXT_SCHEMA
    )
    return texts_df.union(
        apply_per_shard(weighted_df, _extract_main_texts, _TEXT_SCHEMA)
    )


def build_suffix_array(
    tokens: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens and flag where each new prefix begins.

    ``suffix_lengths`` is the number of tokens from each position to the end of its page, where the
    suffix ends. Sorting uses prefix doubling, with ties broken by position.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(suffix_lengths > step, np.roll(ranks, -step), 0)
        ranks = (
            np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1] + 1
        )
        prefix_length += step
    suffix_array = np.argsort(ranks * len(ranks) + np.arange(len(ranks)))
    return suffix_array, np.diff(ranks[suffix_array], prepend=0) != 0


def _parse_and_shard_pages(
    pages: DataFrame, shard_bytes: int, shard_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Assign pages to shards and parse them into ``blocks`` (tag and text per line) and ``zones``.

    Return two DataFrames: the pages of single-shard hosts and the pages of multi-shard hosts.
    """
    url = pages["url"].cast("string")
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        lower(regexp_extract(text_or_empty(url), _HOST_PATTERN, 1)).alias("host"),
        text_or_empty(pages["html"]).alias("html"),
    )
    required_shards = greatest(
        F.sum(octet_length("html")) / shard_bytes, count("*") / shard_pages
    )
    host_sizes = pages_with_host.groupBy("host").agg(
        ceil(required_shards).cast("int").alias("shards"),
        count("*").alias("host_pages"),
    )
    # Spark broadcasts this table if its files are small, or else splits the skewed join partitions.
    large_hosts = materialize(host_sizes.filter(col("shards") > 1))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["html"])
        ):
            parsed = [extract_blocks(page) for page in chunk["html"].to_pylist()]
            lines = [
                "\n".join(f"<{b.tag}> {b.text}" for b in page) or None
                for page in parsed
            ]
            zones = [bytes(block.zone for block in page) for page in parsed]
            chunk = chunk.drop_columns("html").append_column(
                "blocks", pa.array(lines, pa.string())
            )
            yield chunk.append_column("zones", pa.array(zones, pa.binary()))

    # The input partition id spreads out exact duplicate rows and is stable across passes and retries.
    shard_hash = F.hash(spark_partition_id(), "page_id", "url", "html")
    sharded_df = (
        pages_with_host.withColumn("lot", shard_hash)
        .join(large_hosts, "host", "left")
        .fillna({"shards": 1})
    )
    shard = (pmod("lot", "shards") + 1).alias("shard")
    sharded_df = sharded_df.select(
        "page_id", "url", "host", "shards", shard, "host_pages", "html"
    )
    base_schema = (
        "page_id long, url string, host string, shards int, shard int, host_pages long"
    )
    return tuple(
        sharded_df.filter(predicate).mapInArrow(
            parse_batches, f"{base_schema}, blocks string, zones binary"
        )
        for predicate in ("shards = 1", "shards > 1")
    )


class _TokenStream:
    """Concatenated tokens of a shard's pages, with block offsets and each token's page index."""

    def __init__(self, shard: pa.Table) -> None:
        lines = pc.split_pattern(
            shard["blocks"].combine_chunks().cast(pa.binary()), "\n"
        )
        tokens = pc.split_pattern(lines.flatten(), " ")
        encoded = tokens.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._zones = shard["zones"]
        self.tokens = encoded.indices.to_numpy()
        self.block_starts = tokens.offsets.to_numpy()[:-1]
        self.page = (
            lines.value_parent_indices().take(tokens.value_parent_indices()).to_numpy()
        )
        self.room = np.cumsum(np.bincount(self.page))[self.page] - np.arange(
            len(self.page)
        )

    def substrings(self, length: int) -> np.ndarray:
        """Hash the ``length`` tokens starting at each position, consistently across shards."""
        hashes = token_hashes(self._vocabulary.to_pylist())[self.tokens]
        return window_hashes(np.pad(hashes, (0, length - 1)), length)

    def find(
        self, substrings: pa.ChunkedArray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and its index in the hashed ``substrings``."""
        substring_indices = (
            pc.index_in(pa.array(self.substrings(length)), substrings)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero((substring_indices >= 0) & (self.room >= length))
        return positions, substring_indices[positions].astype(np.int64)

    def holders(
        self, positions: np.ndarray, substring_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (substring index, page index) pairs for the given matches."""
        page_count = self.page[-1] + 1
        return np.divmod(
            np.unique(substring_indices * page_count + self.page[positions]), page_count
        )

    def per_word(
        self, positions: np.ndarray, values: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the maximum value of the substrings covering each word, or 0 for block starts."""
        start_values = np.zeros(len(self.tokens), np.int64)
        start_values[positions] = values
        max_values = spread(start_values, length)
        max_values[self.block_starts] = 0
        return max_values

    def candidate_words(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty page's index and the word ``values`` in its highest-ranked zone."""
        zones = np.frombuffer(b"".join(self._zones.to_pylist()), np.uint8)
        zones = np.repeat(zones, np.diff(self.block_starts, append=len(self.tokens)))
        word_positions = np.delete(np.arange(len(self.tokens)), self.block_starts)
        for positions in np.split(
            word_positions, np.flatnonzero(np.diff(self.page[word_positions])) + 1
        ):
            yield self.page[positions[0]], values[
                positions[zones[positions] == zones[positions].max()]
            ]


def _extract_single_shard_host(shard: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Run the full extraction for a single-shard host, which needs no cross-shard aggregation."""
    counts = _count_all_substrings(shard, rule, _has_page_without_article(shard))
    repeated = counts.filter(pc.greater(counts["pages"], 1))
    return _extract_main_texts(
        shard, _compute_substring_weights(shard, repeated, rule), rule
    )


def _has_page_without_article(shard: pa.Table) -> bool:
    """Return whether any page's main text must be extracted from outside the article zone."""
    best_zones = {max(zones, default=FURNITURE) for zones in shard["zones"].to_pylist()}
    return bool(best_zones - {FURNITURE, ARTICLE})


def _is_blank(shard: pa.Table) -> bool:
    return shard["blocks"].null_count == shard.num_rows


def _build_counts_table(
    shard: pa.Table, substrings: pa.Array, pages: np.ndarray
) -> pa.Table:
    shard_metadata = shard.select([*_SHARD_KEY, "host_pages"]).take(
        np.zeros(len(pages), int)
    )
    return pa.table(
        {
            **{name: shard_metadata[name] for name in _SHARD_KEY},
            "host_pages": shard_metadata["host_pages"].fill_null(shard.num_rows),
            "substring": substrings,
            "pages": pages,
        }
    )


def _count_all_substrings(
    shard: pa.Table, rule: BoilerplateRule, with_null: bool
) -> pa.Table:
    """Count the shard's pages that contain each substring of ``rule.min_tokens`` tokens."""
    if _is_blank(shard) or not shard["host"][0].as_py():
        return _build_counts_table(
            shard, pa.array([], pa.int64()), np.empty(0, np.int64)
        )
    stream = _TokenStream(shard)
    suffix_array, is_new_prefix = build_suffix_array(
        stream.tokens, stream.room, rule.min_tokens
    )
    group_starts = np.flatnonzero(is_new_prefix)
    page_counts = np.add.reduceat(
        is_new_prefix | (np.diff(stream.page[suffix_array], prepend=0) != 0),
        group_starts,
    )
    is_full_length = stream.room[suffix_array[group_starts]] >= rule.min_tokens
    substrings = pa.array(
        stream.substrings(rule.min_tokens)[suffix_array[group_starts[is_full_length]]]
    )
    if not with_null:
        return _build_counts_table(shard, substrings, page_counts[is_full_length])
    substrings = pa.concat_arrays([substrings, pa.nulls(1, pa.int64())])
    return _build_counts_table(
        shard, substrings, np.append(page_counts[is_full_length], shard.num_rows)
    )


def _find_template_candidates(shard: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Return candidate template substrings, plus null if all substrings must be counted."""
    counts = _count_all_substrings(shard, rule, _has_page_without_article(shard))
    is_frequent = counts["pages"].to_numpy() / shard.num_rows >= rule.template_share / 2
    return counts.filter(is_frequent | counts["substring"].is_null().to_numpy())


def _count_candidate_pages(
    shard: pa.Table, proposed: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Count the shard's pages per candidate substring, or for all substrings if one is null."""
    if not shard.num_rows or not proposed.num_rows or _is_blank(shard):
        return pa.table({})
    if proposed["substring"].null_count:
        return _count_all_substrings(shard, rule, with_null=True)
    stream = _TokenStream(shard)
    substring_indices, _ = stream.holders(
        *stream.find(proposed["substring"], rule.min_tokens)
    )
    return _build_counts_table(
        shard,
        proposed["substring"],
        np.bincount(substring_indices, minlength=proposed.num_rows),
    )


def _compute_substring_weights(
    shard: pa.Table, repeated: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Add the total ``weight`` of the shard's pages that contain each repeated substring."""
    if not repeated.num_rows:
        return pa.table({})
    totals = np.zeros(repeated.num_rows, np.int64)
    if repeated["substring"].null_count:
        stream = _TokenStream(shard)
        positions, substring_indices = stream.find(
            repeated["substring"], rule.min_tokens
        )
        page_counts = stream.per_word(
            positions, repeated["pages"].to_numpy()[substring_indices], rule.min_tokens
        )
        duplicate_counts = _estimate_duplicate_counts(
            stream, page_counts, repeated["host_pages"][0].as_py(), rule
        )
        # Round up so that a duplicate group's total weight is never less than one page.
        weights = -(-_PAGE_WEIGHT_SCALE // duplicate_counts)
        matched_substrings, matched_pages = stream.holders(positions, substring_indices)
        np.add.at(totals, matched_substrings, weights[matched_pages])
        non_empty_pages = np.unique(stream.page[stream.block_starts])
        totals[repeated["substring"].is_null().to_numpy()] = weights[
            non_empty_pages
        ].sum()
    return repeated.append_column("weight", pa.array(totals))


def _estimate_duplicate_counts(
    stream: _TokenStream, pages: np.ndarray, host_pages: int, rule: BoilerplateRule
) -> np.ndarray:
    """Estimate each page's duplicate group size from the per-word page counts in ``pages``.

    The estimate is the median over the page's words, which is robust to datelines and small edits.
    Template words are excluded, unless so few words would remain that the apparent template must
    be the article itself.
    """
    duplicate_counts = np.ones(stream.page[-1] + 1, np.int64)
    for page, counts in stream.candidate_words(pages):
        non_template_count = np.count_nonzero(
            counts < rule.pages_for_template(host_pages)
        )
        rank = max(non_template_count // 2, int(rule.min_own_share * (len(counts) - 1)))
        duplicate_counts[page] = max(1, np.partition(counts, rank)[rank])
    return duplicate_counts


def _extract_main_texts(
    shard: pa.Table, repeated: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Return the text of each page in the shard, with page chrome and boilerplate removed."""
    zones = [np.frombuffer(page, np.uint8) for page in shard["zones"].to_pylist()]
    block_count = sum(map(len, zones))
    repeat_counts = np.zeros(block_count, np.int64)
    is_template = np.zeros(block_count, bool)
    if block_count and repeated.num_rows:
        repeat_counts, is_template = _compute_block_repeats(
            _TokenStream(shard), repeated, rule
        )

    texts, start = [], 0
    for lines, page_zones in zip(shard["blocks"].to_pylist(), zones):
        blocks = [line.partition(" ")[2] for line in lines.split("\n")] if lines else []
        page_slice = slice(start, start + len(blocks))
        start = start + len(blocks)
        is_main = (
            _select_main_blocks(
                blocks, page_zones, repeat_counts[page_slice], is_template[page_slice]
            )
            if blocks
            else []
        )
        texts.append("\n".join(blocks[index] for index in np.flatnonzero(is_main)))
    return shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _compute_block_repeats(
    stream: _TokenStream, repeated: pa.Table, rule: BoilerplateRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's deduplicated page count (0 unless boilerplate) and template flag."""
    positions, substring_indices = stream.find(repeated["substring"], rule.min_tokens)
    page_counts = stream.per_word(
        positions, repeated["pages"].to_numpy()[substring_indices], rule.min_tokens
    )
    word_counts = np.diff(stream.block_starts, append=len(page_counts)) - 1

    def meets_min_coverage(word_mask: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(word_mask, stream.block_starts)
            >= rule.min_cover * word_counts
        )

    host_pages = repeated["host_pages"][0].as_py()
    is_template = meets_min_coverage(page_counts >= rule.pages_for_template(host_pages))
    if not repeated["substring"].null_count:
        return np.zeros(len(word_counts), np.int64), is_template

    distinct_pages = repeated["weight"].to_numpy() // _PAGE_WEIGHT_SCALE
    # The maximum belongs to the null substring, so it is the host's deduplicated page count.
    threshold = rule.pages_for_boilerplate(distinct_pages.max())
    repeat_counts = stream.per_word(
        positions, distinct_pages[substring_indices], rule.min_tokens
    )
    # Treat words as republished content if they occur mostly in the page's own duplicate group.
    duplicate_counts = _estimate_duplicate_counts(
        stream, page_counts, host_pages, rule
    )[stream.page]
    repeat_counts[
        (2 * duplicate_counts > page_counts) & (2 * repeat_counts <= page_counts)
    ] = 0
    return (
        meets_min_coverage(repeat_counts >= threshold)
        * np.maximum.reduceat(repeat_counts, stream.block_starts),
        is_template,
    )


def _select_main_blocks(
    blocks: list[str],
    zones: np.ndarray,
    repeat_counts: np.ndarray,
    is_template: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the blocks that make up a page's main text."""
    is_candidate = (zones == zones.max()) & (zones != FURNITURE)
    if zones.max() == ARTICLE:
        # An article that is mostly flagged as template is republished content, so keep all of it.
        lengths = np.array([len(block) for block in blocks]) * is_candidate
        return (
            is_candidate & ~is_template
            if 2 * lengths[is_template].sum() < lengths.sum()
            else is_candidate
        )
    if (is_content := is_candidate & (repeat_counts == 0)).any():
        return is_content
    # If every candidate block is repeated on other pages, fall back to the least repeated ones.
    return (
        is_candidate
        & ~is_template
        & (
            repeat_counts
            == repeat_counts[is_candidate].min(initial=repeat_counts.max())
        )
    )
