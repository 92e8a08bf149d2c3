"""End-to-end jobs over a folder of corpus tables.

Every job takes a session and the folder holding the tables
(``articles``, ``page_titles``, ``cite_links``, ``index_responses``,
``count_lines``) and returns a DataFrame.  Jobs that produce files take an
``out`` folder, by default a new folder under the cluster's shared
checkpoint location, write there once, and return what they wrote, read
back, so collecting the result does not recompute or resend anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts as C
from ..operators import ingest as I
from ..operators import joins as J
from ..operators import postings as P
from ..operators import responses as R
from ..operators import search as S
from ..operators import sketches as K
from ..operators import tokens as T
from ..operators import graph as G
from ..operators.graph import connected_components, pagerank
from ..operators import keywords as KW
from ..operators import mentions as M
from ..operators.quality import quality_report
from ..operators import ranking as RK
from ..operators.ranking import check_n, number_rows, top_counts, top_ranked
from ..operators import related as RL
from ..operators.snapshots import changed_documents, records_to_load
from ..session import work_path
from ..sources.dumps import load_dumps, loaded_rows
from ..sources.search_index import index_requests as build_requests
from ..sources.search_index import index_documents
from ..sources.sequence_file import write_sequence_file
from ..sources.tables import read_table
from ..sources.text import (
    read_shards, shard_by_key, split_key_value, write_key_value, write_sharded_key_value,
)

DEFAULT_NEEDLE = "the"
# Placeholder search host under the reserved .invalid domain, which never
# resolves; pass the real host to load an index.
DEFAULT_HOST = "idx-a.search.invalid"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_path(spark, name)


def _one_file(top: DataFrame, order: str = "rank") -> DataFrame:
    # Only for results of at most n rows: one task writes them in order.
    return top.repartition(1).sortWithinPartitions(order)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _articles(spark, tables_dir, spread=None):
    # Tokenizing jobs spread small inputs over all cores; jobs that reduce a
    # body to a number right away pass spread=False so text never shuffles.
    return read_table(spark, tables_dir, "articles", spread=spread)


def _titles(spark, tables_dir):
    return read_table(spark, tables_dir, "page_titles")


def _links(spark, tables_dir):
    return read_table(spark, tables_dir, "cite_links")


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "index_responses")


def _count_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "count_lines")


def _read_counts(spark: SparkSession, path: str, key: str, key_type: str = "string") -> DataFrame:
    pairs = split_key_value(spark.read.text(path).withColumnRenamed("value", "line"))
    k = F.col("key") if key_type == "string" else F.when(
        F.col("key") != "", F.col("key").cast(key_type))
    return pairs.select(k.alias(key), F.col("value").cast("bigint").alias("cnt"))


# ---------------------------------------------------------------- tokens

def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of every record: (doc_id, word)."""
    return T.tokenize(_articles(spark, tables_dir))


def article_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased index terms of each record: (doc_id, term)."""
    return T.document_terms(_articles(spark, tables_dir))


def article_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trigram of every record with its position: (doc_id, pos, trigram)."""
    return T.trigrams(_articles(spark, tables_dir))


def article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of every record: (doc_id, line_no, line)."""
    return T.split_lines(_articles(spark, tables_dir))


def article_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, trigrams and code points per record."""
    return T.token_stats(_articles(spark, tables_dir))


# ---------------------------------------------------------------- counts

def trigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus frequency of every trigram: (trigram, cnt)."""
    return C.trigram_count(_articles(spark, tables_dir))


def word_count_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count words and write ``word<TAB>cnt`` lines to a new folder."""
    path = _out(spark, out, "word_count")
    write_key_value(C.word_count(_articles(spark, tables_dir)), path, "word", "cnt")
    return _read_counts(spark, path, "word")


def corpus_stats_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the word counts, then report (total_words, distinct_words) from them.

    The totals are computed once from the finished count table, so no
    partial pass can inflate them; they are also stored under ``_stats``.
    """
    path = _out(spark, out, "corpus_stats")
    write_key_value(C.word_count(_articles(spark, tables_dir)), f"{path}/counts", "word", "cnt")
    stats = C.corpus_stats(_read_counts(spark, f"{path}/counts", "word"))
    return _materialize(stats, f"{path}/_stats")


def sharded_word_counts(spark: SparkSession, tables_dir: str, shards: int = 2,
                        out: str | None = None) -> DataFrame:
    """Word counts in ``shards`` files hashed by word, each sorted by word."""
    path = _out(spark, out, "sharded_word_counts")
    write_sharded_key_value(C.word_count(_articles(spark, tables_dir)), path, "word", "cnt", shards)
    back = read_shards(spark, path)
    return back.select("shard", F.col("key").alias("word"), F.col("value").cast("bigint").alias("cnt"))


def word_count_seqfile_job(spark: SparkSession, tables_dir: str, shards: int = 2,
                           out: str | None = None) -> DataFrame:
    """Word counts as block-compressed ``(Text, LongWritable)`` SequenceFiles.

    ``shards`` files hashed by word, each sorted by word bytes, under
    ``data``.  The corpus totals are computed once from the count table and
    stored under ``_stats`` beside the data.  Returns the count table the
    files were written from (``read_sequence_file`` reads the files back).
    """
    path = _out(spark, out, "word_count_seqfile")
    counts = _materialize(C.word_count(_articles(spark, tables_dir)), f"{path}/_counts")
    write_sequence_file(shard_by_key(counts, "word", shards), f"{path}/data", "word", "cnt")
    _materialize(C.corpus_stats(counts), f"{path}/_stats")
    return counts


def citation_count_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """In-degree of every cited value, written as ``cited<TAB>cnt`` lines."""
    path = _out(spark, out, "citation_count")
    write_key_value(C.citation_count(_links(spark, tables_dir)), path, "cited", "cnt")
    return _read_counts(spark, path, "cited", "bigint")


def citation_top_job(spark: SparkSession, tables_dir: str, n: int = 10,
                     out: str | None = None) -> DataFrame:
    """Write the full citation count table and, under ``top``, the ``n`` most cited."""
    check_n(n)
    path = _out(spark, out, "citation_top")
    write_key_value(C.citation_count(_links(spark, tables_dir)), f"{path}/counts", "cited", "cnt")
    counts = _read_counts(spark, f"{path}/counts", "cited", "bigint")
    top = _materialize(top_counts(counts, n, "cited"), f"{path}/_top")
    write_key_value(_one_file(top), f"{path}/top", "cited", "cnt")
    return top


def trigram_top_job(spark: SparkSession, tables_dir: str, n: int = 10,
                    out: str | None = None) -> DataFrame:
    """Write the full trigram count table and, under ``top``, the ``n`` most frequent."""
    check_n(n)
    path = _out(spark, out, "trigram_top")
    write_key_value(C.trigram_count(_articles(spark, tables_dir)), f"{path}/counts", "trigram", "cnt")
    counts = _read_counts(spark, f"{path}/counts", "trigram")
    top = _materialize(top_counts(counts, n, "trigram"), f"{path}/_top")
    write_key_value(_one_file(top), f"{path}/top", "trigram", "cnt")
    return top


def top_trigrams(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent trigrams (rank, trigram, cnt), nothing written."""
    return RK.top_trigrams(_articles(spark, tables_dir), n)


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words: (rank, word, cnt)."""
    return RK.top_words(_articles(spark, tables_dir), n)


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records containing each term: (term, records)."""
    return C.term_document_frequency(_articles(spark, tables_dir))


def top_terms_by_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` terms found in the most records: (rank, term, records)."""
    return top_counts(term_document_frequency(spark, tables_dir), n, "term", cnt="records")


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cited ids have each in-degree: (in_degree, pages)."""
    return C.in_degree_histogram(_links(spark, tables_dir))


# ---------------------------------------------------------------- index

def inverted_index_job(spark: SparkSession, tables_dir: str, shards: int = 10,
                       out: str | None = None) -> DataFrame:
    """Term to record ids, written as ``term<TAB>id,id,...`` in ``shards`` sorted files."""
    path = _out(spark, out, "inverted_index")
    index = P.postings_text(P.inverted_index(_articles(spark, tables_dir)))
    write_sharded_key_value(index, path, "term", "ids", shards)
    back = read_shards(spark, path)
    return back.select(F.col("key").alias("term"),
                       F.split("value", ",").cast("array<bigint>").alias("doc_ids"))


# ---------------------------------------------------------------- search

def occurrence_counts(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Matches of ``needle`` in every record: (doc_id, hits)."""
    return S.occurrence_count(_articles(spark, tables_dir, spread=False), needle)


def titled_hits(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Hit counts of uniquely titled records with their labels."""
    return S.titled_hits(_titles(spark, tables_dir), _articles(spark, tables_dir, spread=False),
                         needle)


def search_docs_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE,
                    n: int = 10, out: str | None = None) -> DataFrame:
    """The ``n`` best titled records for ``needle``, written as ``label<TAB>hits``, best first."""
    path = _out(spark, out, "search_docs")
    ranked = _materialize(S.search_docs(_titles(spark, tables_dir),
                                        _articles(spark, tables_dir, spread=False), needle, n),
                          f"{path}/_ranked")
    write_key_value(_one_file(ranked), f"{path}/top", "label", "hits")
    return ranked


def title_search(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE,
                 n: int = 10) -> DataFrame:
    """The ``n`` most cited uniquely titled pages whose title contains ``needle``."""
    return S.title_search(_titles(spark, tables_dir), _links(spark, tables_dir), needle, n)


def search_text_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE,
                    shards: int = 2, out: str | None = None) -> DataFrame:
    """Every text line containing ``needle``, written as ``line<TAB>1`` in ``shards`` files.

    Equal lines land in the same file; tabs inside a line are kept.
    """
    path = _out(spark, out, "search_text")
    matches = S.grep_lines(_articles(spark, tables_dir), needle)
    write_sharded_key_value(matches, path, "line", "cnt", shards, allow_tab_in_key=True, packed=True)
    back = spark.read.text(path)
    # The count follows the last tab; (?s) and \z let a line hold any
    # character the line reader does not break on (U+0085, U+2028, ...).
    return back.select(F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)\z", 1).alias("line"),
                       F.regexp_extract("value", r"(?s)\t([^\t]*)\z", 1).cast("bigint").alias("cnt"))


def ranked_search(spark: SparkSession, tables_dir: str, query: str = "The 1987 STRASSE", n: int = 10) -> DataFrame:
    """The ``n`` titled records most relevant to the words of ``query``."""
    return S.ranked_search(_titles(spark, tables_dir), _articles(spark, tables_dir), query, n)


def article_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` terms that characterise each article best."""
    return KW.article_keywords(_articles(spark, tables_dir, spread=False), n)


def unlinked_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page titles that an article's text mentions without linking to the page."""
    return M.unlinked_mentions(_articles(spark, tables_dir, spread=False), _titles(spark, tables_dir),
                               _links(spark, tables_dir))


# ---------------------------------------------------------------- text dumps and snapshots

def load_text_dumps(spark: SparkSession, dumps_dir: str, out: str | None = None) -> DataFrame:
    """Load raw text dumps into typed tables under ``<out>/tables``; returns all rows.

    Lines with malformed ids are stored under ``<out>/quarantine``.
    """
    return loaded_rows(spark, load_dumps(spark, dumps_dir, _out(spark, out, "text_dumps")))


def reload_plan(old: DataFrame, new: DataFrame, out: str | None = None) -> DataFrame:
    """What a search index must load or drop to follow a new snapshot: ``(doc_id, change)``.

    The records of added and changed documents are stored under ``<out>/load``,
    the ids of removed ones under ``<out>/drop``.
    """
    path = _out(new.sparkSession, out, "reload_plan")
    changes = _materialize(changed_documents(old, new), f"{path}/changes")
    records_to_load(new, changes).write.parquet(f"{path}/load")
    changes.where("change = 'removed'").select("doc_id").write.parquet(f"{path}/drop")
    return changes


# ---------------------------------------------------------------- titles and joins

def rekey_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows keyed by page id: (doc_id, title)."""
    return J.rekey_titles(_titles(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and citation counts stacked with a ``source`` tag."""
    titles = _titles(spark, tables_dir).select("doc_id", F.col("title").alias("value"))
    counts = J.cited_counts(_links(spark, tables_dir)).select("doc_id", F.col("cnt").alias("value"))
    return J.union_sources({"title": titles, "count": counts})


def join_id_title_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Citation counts of uniquely titled pages, written as ``label<TAB>cnt``."""
    path = _out(spark, out, "join_id_title")
    joined = _materialize(J.join_titles(_titles(spark, tables_dir),
                                        J.cited_counts(_links(spark, tables_dir)), "cnt"),
                          f"{path}/_joined")
    write_key_value(joined, f"{path}/labels", "label", "cnt")
    return joined


def join_titles_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation counts joined to every title row of the page."""
    return J.join_titles(_titles(spark, tables_dir), J.cited_counts(_links(spark, tables_dir)),
                         "cnt", strict=False)


def top_cited_titles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most cited pages that have exactly one title row."""
    check_n(n)
    titles = J.unique_by_key(_titles(spark, tables_dir).select("doc_id", "title"), "doc_id", "title")
    counts = J.cited_counts(_links(spark, tables_dir))
    joined = titles.join(counts, "doc_id").select(
        "doc_id", J.label("title", "doc_id").alias("label"), "cnt")
    return top_ranked(joined, n, [F.col("cnt").desc(), F.col("doc_id").asc()],
                      ["doc_id", "label", "cnt"])


def mutual_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pages that cite each other, with the link count each way."""
    return J.mutual_citations(_links(spark, tables_dir))


def uncited_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article ids that no link cites (orphan pages), with their record counts."""
    return J.uncited_records(_articles(spark, tables_dir, spread=False), _links(spark, tables_dir))


def title_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids with several title rows, and those titles."""
    return J.title_id_conflicts(_titles(spark, tables_dir))


def untitled_cited_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited ids without a title row, with their citation counts."""
    return J.untitled_cited_ids(_titles(spark, tables_dir), _links(spark, tables_dir))


def sort_titles_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title file's pairs in total key order with 1-based positions."""
    pairs = _titles(spark, tables_dir).select(
        F.col("title").alias("key"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("value"))
    return number_rows(pairs, ["key", "value"])


# ---------------------------------------------------------------- key/value text

def read_count_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count lines split at their first tab: (key, value)."""
    return split_key_value(_count_lines(spark, tables_dir))


def string_sort_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Sort raw key/value lines by key and store them as one ``(Text, Text)`` SequenceFile."""
    path = _out(spark, out, "string_sort")
    ranked = number_rows(split_key_value(_count_lines(spark, tables_dir)), ["key", "value"])
    # The numbered rows come from range-sorted, checkpointed partitions in
    # order; coalescing them into one partition streams them into the one
    # output file without sorting again.
    write_sequence_file(ranked.coalesce(1), f"{path}/data", "key", "value", value_type="text")
    return ranked


def top_n_job(spark: SparkSession, tables_dir: str, n: int = 10, out: str | None = None) -> DataFrame:
    """Sum item counts and keep the ``n`` largest; any malformed count fails the job."""
    check_n(n)
    path = _out(spark, out, "top_n")
    top = _materialize(I.top_n(_count_lines(spark, tables_dir), n), f"{path}/_top")
    write_key_value(_one_file(top), f"{path}/top", "item", "cnt")
    return top


def top_n_validated(spark: SparkSession, tables_dir: str, n: int = 10,
                    out: str | None = None) -> DataFrame:
    """Sum valid item counts, set malformed lines aside, keep the ``n`` largest.

    Malformed lines and their reasons go to ``quarantine``; the top rows,
    largest first, to ``top``.
    """
    check_n(n)
    path = _out(spark, out, "top_n_validated")
    classified = _materialize(I.classify_count_lines(_count_lines(spark, tables_dir)),
                              f"{path}/_classified")
    I.quarantined(classified).write.parquet(f"{path}/quarantine")
    top = _materialize(I.top_items(I.valid_counts(classified), n), f"{path}/_top")
    write_key_value(_one_file(top), f"{path}/top", "item", "cnt")
    return top


def ingest_count_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed ``(item, cnt)`` pairs of the valid lines, stored as a table.

    Malformed lines are written with their reason to ``quarantine``.
    """
    path = _out(spark, out, "ingest_count_lines")
    classified = _materialize(I.classify_count_lines(_count_lines(spark, tables_dir)),
                              f"{path}/_classified")
    I.quarantined(classified).write.parquet(f"{path}/quarantine")
    return _materialize(I.valid_counts(classified), f"{path}/pairs")


def count_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed count lines with the reason each fails: (line, reason)."""
    return I.quarantined(I.classify_count_lines(_count_lines(spark, tables_dir)))


# ---------------------------------------------------------------- search server

def index_requests(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """The PUT request (url, JSON body) that loads each record."""
    return build_requests(_articles(spark, tables_dir, spread=False), host)


def index_documents_job(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST,
                        transport=None, out: str | None = None, **send_options) -> DataFrame:
    """PUT every record to the search server and store each record's outcome.

    The outcome rows are written once and read back, so later actions do
    not send the documents again.
    """
    path = _out(spark, out, "index_documents")
    outcomes = index_documents(_articles(spark, tables_dir, spread=False), host, transport,
                               **send_options)
    return _materialize(outcomes.drop("response"), f"{path}/outcomes")


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents accepted and finally rejected, from the response log."""
    return R.index_stats(_log(spark, tables_dir))


def index_final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sent document's outcome, response count and latest status."""
    return R.final_status(_log(spark, tables_dir))


def index_status_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses, accepted, rejected and timed-out calls per search host."""
    return R.status_by_host(_log(spark, tables_dir))


def index_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct responses per (attempt, status_code)."""
    return R.retry_summary(_log(spark, tables_dir))


def index_latency_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from the first response to the outcome, per document and host."""
    return R.latency_by_host(_log(spark, tables_dir))


def resume_indexing(spark: SparkSession, tables_dir: str, host: str = DEFAULT_HOST,
                    transport=None, out: str | None = None, **send_options) -> DataFrame:
    """Send the records that the server hasn't accepted; returns them (doc_id, contents).

    The records are stored under ``<out>/pending`` and the outcomes of
    sending them under ``<out>/outcomes``.
    """
    path = _out(spark, out, "resume_indexing")
    pending = _materialize(
        R.pending_records(_articles(spark, tables_dir, spread=False), _log(spark, tables_dir)),
        f"{path}/pending")
    outcomes = index_documents(pending, host, transport, **send_options)
    _materialize(outcomes.drop("response"), f"{path}/outcomes")
    return pending


# ---------------------------------------------------------------- profiling

def corpus_quality_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rows, missing keys, repeats and distinct keys per corpus table, stored as a table."""
    path = _out(spark, out, "quality_report")
    report = quality_report({
        "articles": (_articles(spark, tables_dir, spread=False), "doc_id"),
        "page_titles": (_titles(spark, tables_dir), "doc_id"),
        "cite_links": (_links(spark, tables_dir), "cited"),
    })
    return _materialize(report.coalesce(1), path)


# ---------------------------------------------------------------- estimates

def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size from an HLL sketch (about 0.4% standard error)."""
    return K.approx_distinct(T.words_only(_articles(spark, tables_dir)), "word",
                             alias="distinct_words")


def approx_distinct_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct trigrams from an HLL sketch (about 0.4% standard error)."""
    return K.approx_distinct(T.trigrams_only(_articles(spark, tables_dir)), "trigram",
                             alias="distinct_trigrams")


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words from bounded-memory counters."""
    return K.approx_top(T.words_only(_articles(spark, tables_dir)), "word", n)


def approx_top_cited(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most cited pages from bounded-memory counters."""
    return K.approx_top(_links(spark, tables_dir), "cited", n)


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str,
                               quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Estimated quantiles of the per-page citation counts."""
    degrees = C.citation_count(_links(spark, tables_dir), keep_null=False)
    return K.approx_quantiles(degrees, "cnt", quantiles, alias="in_degree")


# ---------------------------------------------------------------- graph

def citation_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85,
                      tol: float = 1e-9) -> DataFrame:
    """PageRank of every page in the citation graph: (doc_id, pr)."""
    return pagerank(_links(spark, tables_dir), damping, tol)


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected component (smallest member id) of every page."""
    return connected_components(_links(spark, tables_dir))


def click_distances(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """Fewest clicks from a start page to every page it leads to.

    Without a ``start``, the citing page with the smallest id is taken.
    """
    links = _links(spark, tables_dir)
    if start is None:
        start = links.agg(F.min("citing")).first()[0]
    if start is None:
        raise ValueError("there are no links to start from")
    return G.click_distances(links, start)


def related_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages most often cited together with each page."""
    return RL.related_pages(_links(spark, tables_dir), n)
