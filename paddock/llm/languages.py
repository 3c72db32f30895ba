"""Tell the language of web pages from their text and from what the page, its address and its host suggest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.grouping import join_spread
from paddock.llm.html_pages import article_text
from paddock.operators.staging import written
from paddock.llm.textblocks import mixed, row_numbers, text_blocks

#: About so many labelled documents of each language are used for the letter statistics; of rarer languages, all.
TRAINING_ROWS = 1_000
BUCKETS = 1 << 16
#: Share of all languages' letter runs in each language's own, so that runs unseen in a few documents don't rule it out.
COMMON_SHARE = 0.1
#: Neighbouring letters depend on each other, so each counts only in part, and a long text no more than this many.
EVIDENCE_SHARE, MOST_EVIDENCE = 0.2, 400
#: Pages that a wider group's shares count for when a narrower one is smoothed.
PRIOR_PAGES = 5.0

_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([a-zA-Z]{2,3})""", re.IGNORECASE)


def _letter_runs(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every run of three bytes, with A-Z counted as a-z."""
    lower = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint64)
    if len(lower) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = (lower[:-2] << np.uint64(16)) | (lower[1:-1] << np.uint64(8)) | lower[2:]
    rows = row_numbers(bounds)
    inside = rows[:-2] == rows[2:]
    return (mixed(runs[inside]) & np.uint64(BUCKETS - 1)).astype(np.int64), rows[:-2][inside]


def learn_letters(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """All languages of the labelled documents, and the log probability of every letter run in each.

    The letter runs come from a bounded sample of each language's documents, chosen by hash.
    """
    usable = docs.select(F.col(language).alias("code"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw"))
    usable = usable.where(F.col("code").isNotNull() & (F.octet_length("text") > 2)).withColumn("draw", F.pmod("draw", F.lit(1 << 30)) / (1 << 30))
    # The smallest draw is always in, also where many documents are equal and so have one draw.
    limits = usable.groupBy("code").agg(F.greatest(F.lit(TRAINING_ROWS) / F.count("*"), F.min("draw")).alias("limit"))
    texts = usable.join(F.broadcast(limits), "code").where("draw <= limit")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column("code").to_pylist()
            for block in text_blocks(batch.column("text")):
                buckets, rows = _letter_runs(block.text, block.bounds)
                for code in set(codes[block.first_row : block.first_row + block.rows]):
                    own = np.array([c == code for c in codes[block.first_row : block.first_row + block.rows]])
                    totals[code] = totals.get(code, 0) + np.bincount(buckets[own[rows]], minlength=BUCKETS)
        for code, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([code] * len(used)), pa.array(used), pa.array(found[used])], ["code", "bucket", "times"])

    counted = texts.select("code", "text").mapInArrow(count, "code string, bucket long, times long")
    found = counted.groupBy("code", "bucket").agg(F.sum("times").alias("times")).toPandas()
    codes = sorted(set(found["code"]))
    table = np.zeros((len(codes), BUCKETS))
    table[found["code"].map(codes.index).astype(int), found["bucket"]] = found["times"]
    common = table.sum(axis=0) + 0.5
    own = table / table.sum(axis=1, keepdims=True)
    return codes, np.log((1 - COMMON_SHARE) * own + COMMON_SHARE * common / common.sum()).astype(np.float32)


def _evidence(pages: DataFrame, codes: list[str], table: np.ndarray) -> DataFrame:
    """Each page's text likelihood for every language, scaled to a sum of one, and its declared language."""
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column("html").to_pylist()
            declared = [found[1].lower() if (found := _DECLARED.search(page or "")) else None for page in html]
            likely = []
            for block in text_blocks(pa.array([article_text(page) for page in html], pa.string())):
                buckets, rows = _letter_runs(block.text, block.bounds)
                counts = np.bincount(rows, minlength=block.rows)
                weight = np.minimum(counts * EVIDENCE_SHARE, MOST_EVIDENCE) / np.maximum(counts, 1)
                logs = np.stack([np.bincount(rows, shared.value[i][buckets], block.rows) * weight for i in range(len(codes))], axis=1)
                shares = np.exp(logs - logs.max(axis=1, keepdims=True))
                likely.append(shares / shares.sum(axis=1, keepdims=True))
            columns = np.concatenate([*likely, np.zeros((0, len(codes)))]).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), batch.column("url"), pa.array(declared, pa.string()), *map(pa.array, columns)],
                ["page", "url", "declared", *(f"text_{i}" for i in range(len(codes)))],
            )

    kind = pages.schema["page"].dataType.simpleString()
    return pages.mapInArrow(weigh, f"page {kind}, url string, declared string" + "".join(f", text_{i} double" for i in range(len(codes))))


def identify(pages: DataFrame, docs: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row for each row of ``pages``: key, url, ``lang``, ``confidence``, ``text_lang`` and ``declared``.

    The text's likelihoods are multiplied by how often pages in a language
    declare what this page declares, by how often they have its address suffix,
    and by the host's share of the language. The shares come from all
    pages: a host's are smoothed by its domain's, and those by all pages'. A
    page without text is judged by the rest alone and has no ``text_lang``. NULL urls share one group.
    ``docs`` supplies labelled texts; without any, languages are NULL.
    """
    codes, table = learn_letters(docs)
    each = range(len(codes))
    narrow = pages.select(F.col(key).alias("page"), F.col(url).cast("string").alias("url"), F.col(page).alias("html"))
    if not codes:
        none = F.lit(None).cast("string")
        return narrow.select(
            F.col("page").alias(key), F.col("url").alias(url), none.alias("lang"),
            F.lit(0.0).alias("confidence"), none.alias("text_lang"), none.alias("declared"),
        )
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    seen = written(
        _evidence(narrow, codes, table)
        .withColumn("host", host)
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .withColumn("stated", F.coalesce("declared", F.lit(""))),
        "evidence",
    )

    def totals(*by: str, name: str) -> DataFrame:
        return seen.groupBy(*by).agg(*(F.sum(f"text_{i}").alias(f"{name}_{i}") for i in each))

    def smoothed(counts: DataFrame, name: str, wider: str) -> DataFrame:
        total = reduce(Column.__add__, (F.col(f"{name}_{i}") for i in each)) + PRIOR_PAGES
        return counts.withColumns({f"{name}_{i}": (F.col(f"{name}_{i}") + PRIOR_PAGES * F.col(f"{wider}_{i}")) / total for i in each})

    everywhere = totals(name="all").first()
    pages_seen = sum(everywhere[f"all_{i}"] or 0.0 for i in each) or 1.0
    shares = [((everywhere[f"all_{i}"] or 0.0) + 1) / (pages_seen + len(codes)) for i in each]
    domains = totals("domain", name="domain").withColumns({f"all_{i}": F.lit(shares[i]) for i in each})
    domains = smoothed(domains, "domain", "all").select("domain", *(f"domain_{i}" for i in each))
    hosts = smoothed(totals("host", "domain", name="host").join(domains, "domain"), "host", "domain")

    def given_language(by: str) -> DataFrame:
        """How likely each value of a clue is in each language."""
        counts = totals(by, name=by)
        return counts.withColumns({f"{by}_{i}": (F.col(f"{by}_{i}") + 1) / (shares[i] * pages_seen + 10) for i in each})

    known = join_spread(seen, hosts.drop("domain"), "host", "page")
    for clue in ("stated", "suffix"):
        known = join_spread(known, given_language(clue), clue, "page")
    products = [F.col(f"text_{i}") * F.col(f"host_{i}") * F.col(f"stated_{i}") * F.col(f"suffix_{i}") for i in each]
    best = F.greatest(*products) if len(codes) > 1 else products[0]
    best_text = F.greatest(*(F.col(f"text_{i}") for i in each)) if len(codes) > 1 else F.col("text_0")
    return known.select(
        F.col("page").alias(key),
        F.col("url").alias(url),
        F.coalesce(*(F.when(products[i] == best, F.lit(codes[i])) for i in each)).alias("lang"),
        (best / reduce(Column.__add__, products)).alias("confidence"),
        F.coalesce(*(F.when((F.col(f"text_{i}") == best_text) & (best_text > 1 / len(codes) + 1e-6), F.lit(codes[i])) for i in each)).alias(
            "text_lang"
        ),
        "declared",
    )
