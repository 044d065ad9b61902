"""Main-text extraction: remove the template that repeats across a host's pages and keep the rest.

Each page is tokenized into two streams. The word stream holds the words of all visible blocks. The
layout stream holds the tags with a placeholder slot per block, so a menu, footer or ad repeats even
if its words change from page to page. The streams of a host's distinct pages are concatenated, and
a suffix array finds the token runs (n-grams) that recur across pages. Covered blocks are removed.

Large hosts are sharded, but counts are still aggregated over the whole host. There are few runs
outside the articles, so each shard reports all of them. A run inside the articles must occur on
most pages, and therefore on most pages of some shard, so candidates from any shard are counted in
every shard.

Repetition cannot detect reader comments or the boilerplate of a single-page host. The remaining
blocks are therefore filtered on the page's own markup, as parsed by ``html_blocks``.
"""

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rubricate.execution import ship_by_value
from rubricate.llm.arrays import changes, positions_in
from rubricate.llm.html_blocks import SLOT, Page, PageReader, find_roles
from rubricate.llm.suffix_arrays import sort_to_depth
from rubricate.llm.texts import hash_spans, rolling_hashes
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize, releasing_shuffles

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_SHARD = ["host", "shard"]
_RUN = ["host", "run"]
_PARSED = "page_id BIGINT, url STRING, host STRING, digest BIGINT, page BINARY"
_DISTINCT = "host STRING, digest BIGINT, page BINARY, copies BIGINT"
_PROPOSED = "host STRING, run BIGINT"
_COUNTED = (
    "host STRING, shard BIGINT, run BIGINT, in_layout BOOLEAN, pages BIGINT, outer_pages BIGINT, "
    "central_words BIGINT, copies BIGINT"
)
_STRIPPED = "page_id BIGINT, url STRING, text STRING, template_blocks BIGINT, marked_blocks BIGINT"
_REMEMBERED_PAGES = 500_000
_LEAST_SHARD_PAGES = 32


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting a host's template. A run is an n-gram of ``run_tokens`` tokens.

    Outside the article, a word run is template if it occurs there on at least ``outer_pages``
    distinct pages, and a layout run if it occurs on at least ``layout_pages``, regardless of host
    size. A block is removed if the template covers ``min_covered`` of its words, or if it is a slot
    of at most ``slot_words`` words whose layout position is covered.

    Inside the article, a run must reach both ``central_share`` and ``central_pages`` of the pages.
    The pages are treated as versions of one article, and their shared article text is kept, if no
    block would remain or if that text exceeds ``version_share`` of the article words of both this
    page and the host's average page. If ``use_markup`` is false, only repetition is used.
    """

    run_tokens: int = 6
    outer_pages: int = 4
    layout_pages: int = 2
    min_covered: float = 0.6
    slot_words: int = 30
    central_share: float = 0.8
    central_pages: int = 4
    version_share: float = 0.7
    use_markup: bool = True


def extract_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 2 << 20
) -> DataFrame:
    """Extract the main ``text`` from each row of ``page_id``, ``url`` and ``html``.

    Blocks are separated by blank lines. ``template_blocks`` counts the blocks removed as host
    template, and ``marked_blocks`` those removed on markup alone. ``shard_bytes`` is the amount of
    HTML per suffix array and does not affect the result.

    Null or empty HTML yields empty text, and HTML is never truncated. A page whose URL is null or
    has no host is filtered on markup only. Duplicate pages are counted once, but each gets an
    output row. Other columns are ignored.
    """
    ship_by_value()
    search = _Search(rules)
    spark = pages.sparkSession
    url = F.make_valid_utf8("url")
    host = F.coalesce(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("")).alias("host")
    html = F.make_valid_utf8("html").alias("html")
    pages = pages.select(F.col("page_id").cast("long"), "url", host, html)
    extra = F.least(
        F.sum(F.octet_length("html")) / shard_bytes, F.count("*") / _LEAST_SHARD_PAGES
    )
    salt_counts = pages.groupBy("host").agg((F.floor(extra) + 1).alias("ways"))
    large_hosts = materialize(salt_counts.where("ways > 1"))
    # Re-reading the HTML is cheaper than storing the corpus in addition to its shuffle files.
    with releasing_shuffles(spark), ScratchDirectory(spark) as scratch:
        counts = scratch.keep(
            _count_runs(pages.where("host != ''"), large_hosts, search)
        )
        dup_ratio = F.col("copies") / F.greatest("pages", F.lit(_LEAST_SHARD_PAGES))
        salt_counts = counts.where("run IS NULL").select(
            *_SHARD, F.floor(dup_ratio).alias("ways")
        )
        hot_shards = materialize(salt_counts.where("ways > 1"))
        templates = materialize(
            _to_all(_templates(counts, rules, scratch), hot_shards, "part")
        )

    # Salt shards that are skewed by duplicates, replicating the shard's template to every part.
    row_hash = F.xxhash64("page_id", "url")
    shard_hash = F.when(F.col("host") == "", row_hash).otherwise(F.col("digest"))
    sharded = _to_one(
        pages.mapInArrow(search.parse, _PARSED), large_hosts, "shard", shard_hash
    )
    parts = _to_one(sharded, hot_shards, "part", row_hash).groupBy(*_SHARD, "part")
    cogrouped = parts.cogroup(templates.groupBy(*_SHARD, "part"))
    return cogrouped.applyInArrow(
        lambda part, template: search.strip(part, template), _STRIPPED
    )


def _to_one(
    df: DataFrame, hot_keys: DataFrame, salt_col: str, row_hash: Column
) -> DataFrame:
    """Assign each row a salt from 1 to its key's ``ways``, or 0 if the key is not salted."""
    salt = F.coalesce(F.pmod(row_hash, "ways") + 1, F.lit(0))
    return (
        lookup(df, hot_keys, hot_keys.columns[:-1])
        .withColumn(salt_col, salt)
        .drop("ways")
    )


def _to_all(df: DataFrame, hot_keys: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each row for every salt that ``_to_one`` can assign."""
    salt = F.explode(F.coalesce(F.sequence(F.lit(1), "ways"), F.lit([0])))
    return (
        lookup(df, hot_keys, hot_keys.columns[:-1])
        .withColumn(salt_col, salt)
        .drop("ways")
    )


def _count_runs(
    pages: DataFrame, large_hosts: DataFrame, search: "_Search"
) -> DataFrame:
    """Apply ``_Search.count`` to every shard of deduplicated pages."""
    distinct = pages.select("host", "html").mapInArrow(search.parse_distinct, _DISTINCT)
    shards = _to_one(distinct, large_hosts, "shard", F.col("digest")).groupBy(*_SHARD)
    candidates = shards.applyInArrow(lambda shard: search.propose(shard), _PROPOSED)
    cogrouped = shards.cogroup(
        _to_all(candidates.distinct(), large_hosts, "shard").groupBy(*_SHARD)
    )
    return cogrouped.applyInArrow(
        lambda shard, runs: search.count(shard, runs), _COUNTED
    )


def _templates(
    counts: DataFrame, rules: TemplateRules, scratch: ScratchDirectory
) -> DataFrame:
    """Return each shard's template runs, with ``usual_words`` set if they apply inside articles."""
    avg_words = (F.sum("central_words") / F.sum("pages")).alias("usual_words")
    shards = counts.where("run IS NULL")
    runs = counts.where("run IS NOT NULL")
    host_stats = shards.groupBy("host").agg(F.sum("pages").alias("all"), avg_words)
    totals = runs.groupBy(*_RUN, "in_layout").agg(
        F.sum("pages").alias("pages"), F.sum("outer_pages").alias("outer_pages")
    )
    min_pages = F.when(F.col("in_layout"), rules.layout_pages).otherwise(
        rules.outer_pages
    )
    is_outer = F.col("outer_pages") >= min_pages
    is_frequent = F.col("pages") >= rules.central_pages
    is_central = is_frequent & (F.col("pages") / F.col("all") >= rules.central_share)
    template = (
        lookup(totals.where(is_outer | is_frequent), host_stats, ["host"])
        .where(is_outer | is_central)
        .select(*_RUN, F.when(is_central, F.col("usual_words")).alias("usual_words"))
    )
    return lookup(runs.select(*_RUN, "shard"), scratch.keep(template), _RUN, "inner")


class _Search:
    """The template detection and removal steps that run on executors."""

    def __init__(self, rules: TemplateRules):
        self.rules = rules
        ddls = (_PARSED, _DISTINCT, _PROPOSED, _COUNTED, _STRIPPED)
        self.schemas = {ddl: to_arrow_schema(StructType.fromDDL(ddl)) for ddl in ddls}

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse each row's HTML into a serialized, compressed page and its digest."""
        for batch, digests, blobs in self._packed(batches):
            key_cols = {name: batch[name] for name in ("page_id", "url", "host")}
            yield from self._table(
                _PARSED, **key_cols, digest=digests, page=blobs
            ).to_batches()

    def parse_distinct(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like ``parse``, but emit each page once per task and only count its duplicates."""
        seen = set()
        for batch, digests, blobs in self._packed(batches):
            keys = list(zip(batch["host"].to_pylist(), digests))
            counts = Counter(keys)
            new = {k: page for k, page in zip(keys, blobs) if k not in seen}
            if len(seen) > _REMEMBERED_PAGES:
                seen.clear()
            seen.update(new)
            host, digest = zip(*counts)
            columns = {
                "page": list(map(new.get, counts)),
                "copies": list(counts.values()),
            }
            yield from self._table(
                _DISTINCT, host=host, digest=digest, **columns
            ).to_batches()

    def propose(self, shard: pa.Table) -> pa.Table:
        """Return candidate word runs that may be frequent enough here to apply inside articles.

        Such a run is missing from only a few pages, so it must also occur in any sample larger than
        that number. Only the shortest pages are therefore scanned.
        """
        blobs = sorted(_distinct_pages(shard), key=len)
        max_missing = len(blobs) - math.floor(self.rules.central_share * len(blobs))
        sample = blobs[: max_missing + max(max_missing // 2, self.rules.central_pages)]
        run, in_layout, page_counts, _ = _Streams(sample, self.rules).repeats()
        is_sharded = shard["shard"][0].as_py() > 0
        is_eligible = is_sharded or len(blobs) >= self.rules.central_pages
        run = run[is_eligible & ~in_layout & (page_counts >= len(sample) - max_missing)]
        return self._table(
            _PROPOSED, run=run, host=pa.repeat(shard["host"][0], len(run))
        )

    def count(self, shard: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return page counts per outer or candidate run, plus shard totals in a null-run row."""

        def build_rows(**columns: np.ndarray | list) -> pa.Table:
            keys = {
                name: pa.repeat(shard[name][0], len(columns["pages"]))
                for name in _SHARD
            }
            return self._table(_COUNTED, **keys, **columns)

        streams = _Streams(_distinct_pages(shard), self.rules)
        repeats = streams.repeats()
        mask = (repeats.outer_pages > 0) | np.isin(
            repeats.run, candidates["run"].to_numpy()
        )
        totals = build_rows(
            pages=[len(streams.pages)],
            central_words=[streams.words[streams.central].sum()],
            copies=[shard["copies"].to_numpy().sum()],
        )
        runs = build_rows(
            **{name: column[mask] for name, column in repeats._asdict().items()}
        )
        return pa.concat_tables([totals, runs])

    def strip(self, part: pa.Table, template: pa.Table) -> pa.Table:
        """Return each page's text without blocks covered by the template or flagged by markup."""
        streams = _Streams(part["page"].to_pylist(), self.rules)
        central_runs = template.drop_null()
        text_covered, slot_covered = streams.covered_by(template["run"])
        sitewide, _ = streams.covered_by(central_runs["run"])
        avg_words = central_runs["usual_words"].to_numpy().max(initial=0)
        results = []
        for page, roles, blocks in zip(
            streams.pages, streams.roles, streams.blocks_of_pages()
        ):
            if sitewide[blocks].any():
                roles = find_roles(
                    page, self.rules.slot_words, repeated=sitewide[blocks]
                )
            central, slot, flagged = np.array(roles, bool)
            removed = ~central & (text_covered[blocks] | (slot & slot_covered[blocks]))
            shared = central & sitewide[blocks]
            word_counts = streams.words[blocks]
            max_shared = self.rules.version_share * max(
                word_counts[central].sum(), avg_words
            )
            if (
                word_counts[shared].sum() <= max_shared
                and not (removed | shared | flagged).all()
            ):
                removed |= shared
            text = "\n\n".join(compress(page.texts, ~(removed | flagged)))
            results.append((text, removed.sum(), (flagged & ~removed).sum()))
        columns = dict(zip(["text", "template_blocks", "marked_blocks"], zip(*results)))
        return self._table(
            _STRIPPED, page_id=part["page_id"], url=part["url"], **columns
        )

    def _packed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = PageReader(self.rules.use_markup)
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            digests, blobs = [], []
            for html in batch["html"]:
                page = reader.read(html.as_py() or "")
                canonical = "\n".join(
                    [*page.texts, *page.layout, f"{page.unlinked}{page.claims}"]
                )
                digests.append(xxhash.xxh64_intdigest(canonical.encode()) >> 1)
                blobs.append(compressor.compress(pickle.dumps(tuple(page))))
            yield batch, digests, blobs

    def _table(self, ddl: str, **columns: object) -> pa.Table:
        """Build an Arrow table with a declared schema, filling missing columns with nulls."""
        schema = self.schemas[ddl]
        n_rows = len(next(iter(columns.values())))
        arrays = {
            col.name: columns.get(col.name, pa.nulls(n_rows, col.type))
            for col in schema
        }
        return pa.table(arrays, schema)


class _Repeats(NamedTuple):
    """Distinct runs with their page counts, both overall and outside the article."""

    run: np.ndarray
    in_layout: np.ndarray
    pages: np.ndarray
    outer_pages: np.ndarray


class _Streams:
    """Concatenated token streams of a set of pages: one line per block, then one per layout."""

    def __init__(self, blobs: list[bytes], rules: TemplateRules):
        decompress = zstandard.ZstdDecompressor().decompress
        self.rules = rules
        self.pages = [Page(*pickle.loads(decompress(blob))) for blob in blobs]
        self.roles = [find_roles(page, rules.slot_words) for page in self.pages]
        self.central, self.slot, _ = (
            np.fromiter(chain(*role), bool) for role in zip(*self.roles)
        )
        self.n_blocks = np.array([len(page.texts) for page in self.pages])

        lines = [
            f"<{page.tags[element]}> {text} </{page.tags[element]}>\n"
            for page in self.pages
            for text, element in zip(page.texts, page.owners)
        ]
        layouts = [f"{' '.join(page.layout)}\n" for page in self.pages]
        self.tokens, line_idx = _tokens("".join(lines + layouts).encode())
        self.hashes = rolling_hashes(self.tokens, rules.run_tokens)
        page_idx = np.arange(len(self.pages))
        self.stream = np.append(
            page_idx.repeat(self.n_blocks), len(page_idx) + page_idx
        )[line_idx]

        is_word = (line_idx < len(lines)) & ~(
            changes(line_idx) | changes(line_idx[::-1])[::-1]
        )
        is_slot = (line_idx >= len(lines)) & (
            self.tokens == _tokens(f"{SLOT}\n".encode())[0]
        )
        self.word_places = np.flatnonzero(is_word)
        self.slot_places = np.flatnonzero(is_slot)
        self.word_blocks = line_idx[is_word]
        self.words = np.bincount(self.word_blocks, minlength=len(lines))

    def blocks_of_pages(self) -> Iterator[slice]:
        ends = self.n_blocks.cumsum()
        return map(slice, ends - self.n_blocks, ends)

    def repeats(self) -> _Repeats:
        """Count pages per run using the suffix array, where equal prefixes are adjacent."""
        size = self.rules.run_tokens
        suffixes, boundaries = sort_to_depth(self.tokens, size)
        valid = (
            self.stream == np.append(self.stream, np.full(size - 1, -1))[size - 1 :]
        )[suffixes]
        interval, suffixes = boundaries.cumsum()[valid], suffixes[valid]
        first = changes(interval)
        interval, stream = first.cumsum() - 1, self.stream[suffixes]

        is_outer = np.zeros(len(self.tokens) + 1, np.int32)
        is_outer[self.word_places[~self.central[self.word_blocks]] + 1] = 1
        is_outer[self.slot_places[self.slot] + 1] = 1
        prefix_sums = is_outer.cumsum()
        has_outer = prefix_sums[suffixes + size] > prefix_sums[suffixes]

        def count_pages(selection: np.ndarray | slice) -> np.ndarray:
            pairs = np.sort(interval[selection] << 32 | stream[selection])
            return np.bincount(pairs[changes(pairs)] >> 32, minlength=first.sum())

        run = self.hashes[suffixes[first]].view("i8")
        in_layout = stream[first] >= len(self.pages)
        return _Repeats(
            run, in_layout, count_pages(slice(None)), count_pages(has_outer)
        )

    def covered_by(self, runs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over blocks: whether ``runs`` cover enough words, and the slot."""
        starts = np.flatnonzero(
            positions_in(np.sort(runs.to_numpy().view("u8")), self.hashes) >= 0
        )
        covered = np.zeros(len(self.tokens), bool)
        covered[starts[:, None] + np.arange(self.rules.run_tokens)] = True
        n_covered = np.bincount(
            self.word_blocks, covered[self.word_places], len(self.words)
        )
        return (
            n_covered >= self.rules.min_covered * self.words,
            covered[self.slot_places],
        )


def _distinct_pages(shard: pa.Table) -> list[bytes]:
    columns = shard.select(["digest", "page"]).drop_null().to_pydict()
    return list(dict(zip(*columns.values())).values())


def _tokens(stream: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and line number of every token."""
    data = np.frombuffer(stream, np.uint8)
    ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    starts = np.append(0, ends + 1)[:-1]
    is_eol = data[ends] == ord("\n")
    return (
        hash_spans(stream + bytes(8), starts, ends - starts),
        is_eol.cumsum() - is_eol,
    )
