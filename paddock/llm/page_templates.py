"""Extract the main text of web pages by the template that the pages of a host share.

Elements and texts that occur equally often on the same pages of a host form an
equivalence class. Classes that hold elements and are on most pages make up
the host's template; what they leave open are slots, and the article is in
the slots that are not set aside.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.grouping import join_spread
from paddock.llm.html_pages import Text, article_text, read_blocks
from paddock.operators.staging import written

#: A template is learnt from at least so many different pages of a host.
LEAST_PAGES = 3
#: Tokens in a valid class.
LEAST_TOKENS = 3


def token_name(item: Text | str) -> int:
    """A 64-bit name for an element's path, or for a text and its path."""
    value = f"{item.path}\n{item.text}" if isinstance(item, Text) else item
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element, and each text that is not set aside, occurs on a page, and where it comes first."""
    for batch in batches:
        hosts, names, pages, counts, texts, places = [], [], [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            items = [item for item in read_blocks(page or "") if not (isinstance(item, Text) and item.aside)]
            named = [token_name(item) for item in items]
            first = {name: i for i, name in reversed([*enumerate(named)])}
            digest = token_name(page or "")
            for name, count in Counter(named).items():
                hosts.append(host)
                names.append(name)
                pages.append(digest)
                counts.append(count)
                texts.append(isinstance(items[first[name]], Text))
                places.append(first[name] / len(items))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(names, pa.int64()), pa.array(pages, pa.int64()), pa.array(counts, pa.int32()),
             pa.array(texts, pa.bool_()), pa.array(places, pa.float64())],
            ["host", "token", "page", "times", "is_text", "place"],
        )


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``repeated``, the names of the texts that belong to its template.

    The occurrence vector of a token is summarised by a checksum over pages and
    counts, so no task ever holds a whole vector. A class is valid if it is on
    more than half of the host's pages and has enough tokens, elements among
    them; it nests in the template where its first element does, which must
    come before its texts. So few tokens pass that a host's template is at most
    about as long as two of its pages.
    """
    tokens = pages.select("host", "html").mapInArrow(
        _tokens, "host string, token long, page long, times int, is_text boolean, place double"
    )
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.first("is_text").alias("is_text"),
        F.avg("place").alias("place"),
    )
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    frequent = vectors.where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where("2 * pages > all_pages")
    classes = frequent.groupBy("host", "vector", "pages").agg(
        F.count("*").alias("tokens"),
        F.min(F.when(~F.col("is_text"), F.col("place"))).alias("opens"),
        F.collect_list(F.when(F.col("is_text"), F.struct("token", "place"))).alias("texts"),
    )
    valid = classes.where(F.col("opens").isNotNull() & (F.col("tokens") >= LEAST_TOKENS))
    texts = valid.select("host", "opens", F.explode("texts").alias("text")).where("text.place > opens")
    return texts.groupBy("host").agg(F.collect_set("text.token").alias("repeated"))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row for each row of ``pages``: key, url, ``text`` and ``n_chars``.

    ``text`` is the article without menus, notices, forms, comments and other
    parts set aside, character references decoded, one space between words and
    blocks. A NULL or empty page has an empty text. Pages without a url are
    read without a template. Repeated rows give repeated results; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    hosted = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))
    templates = written(host_templates(hosted.where("host != ''")), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist())
            texts = [article_text(value, frozenset(repeated or ()), token_name) for value, repeated in rows]
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), batch.column("url"), pa.array(texts, pa.string()), lengths], [key, url, "text", "n_chars"]
            )

    known = join_spread(hosted, templates, "host", "html", "left")
    kind = pages.schema[key].dataType.simpleString()
    return known.select("page", "url", "html", "repeated").mapInArrow(
        extract, f"`{key}` {kind}, `{url}` string, text string, n_chars long"
    )
