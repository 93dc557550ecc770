"""Complaint text: validation, tokens, vocabulary, TF-IDF and corpus reports.

The pipeline has a *fit* half and an *apply* half:

* fitting aggregates over the whole corpus into a vocabulary of at most ``k``
  terms with their IDF, which is collected to the driver, and a table of
  category labels, which stays a table.
* applying is per document: restriction to the vocabulary, term
  frequencies, TF-IDF weights and sparse vectors are array expressions on
  the document's own row, so they need no shuffle at all.

Tokenisation follows two rules on purpose.  Counting words (vocabulary,
reports) splits the lower-cased narrative on single spaces and strips every
non-letter; matching a document against the vocabulary splits the same way
but does not strip, so ``loan.`` counts towards ``loan`` in the vocabulary
yet does not match it inside a document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column
from cabcorpus.functions.text import clean_tokens, count_words, split_on_spaces, unit_hash
from cabcorpus.operators.relational import number_in_order, top_k_global, top_ranked_per_group
from cabcorpus.session import new_work_dir
from cabcorpus.sources.files import read_table, write_parquet

DEFAULT_VOCABULARY_SIZE = 200
DATE_PREFIX = "201"
# Terms that the approximate vocabulary's sketch tracks.  Its counts are off by
# at most about 3.5 / 16,384 of all tokens (the sketch's size is a power of two).
TRACKED_TERMS = 10_000

REJECT_REASONS = ["field_count", "date_prefix", "blank_narrative"]


# ---------------------------------------------------------------- validation and parsing

def complaint_fields(line: str | Column) -> Column:
    """The comma fields of a line; quotes mean nothing, empties are kept."""
    return F.split(as_column(line), ",", -1)


def complaint_reject_reason(line: str | Column, date_prefix: str = DATE_PREFIX) -> Column:
    """First failing rule of a complaint line, or NULL for a valid line."""
    fields = complaint_fields(line)
    return (F.when(F.size(fields) != 3, F.lit("field_count"))
            .when(~F.get(fields, 0).startswith(date_prefix), F.lit("date_prefix"))
            .when(~F.get(fields, 2).rlike(r"(?U)\S"), F.lit("blank_narrative")))


def parse_complaints(lines: DataFrame, date_prefix: str = DATE_PREFIX) -> DataFrame:
    """Valid lines as ``(doc_id, received, category, narrative)``.

    ``doc_id`` is the line number, so equal texts stay separate documents and
    ids never depend on partitioning.  The narrative is lower-cased (Unicode
    rules); the category is kept exactly as written.
    """
    fields = complaint_fields("line")
    return (lines.where(complaint_reject_reason("line", date_prefix).isNull())
            .select(F.col("line_no").alias("doc_id"),
                    F.get(fields, 0).alias("received"),
                    F.get(fields, 1).alias("category"),
                    F.lower(F.get(fields, 2)).alias("narrative")))


def complaint_line_rejects(lines: DataFrame, date_prefix: str = DATE_PREFIX) -> DataFrame:
    """Invalid lines with the first rule they break (the quarantine rows)."""
    return (lines.select("line_no", "line", complaint_reject_reason("line", date_prefix).alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- word counts and vocabulary

def corpus_terms(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned token of every narrative, stop words included."""
    return docs.select(*keep, F.explode(clean_tokens("narrative")).alias("term"))


def without_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` is a ``word`` of the stop-word table."""
    kept = terms.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    return kept.select(*terms.columns)


def word_counts(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Corpus-wide ``(term, n)``.  Partial counts combine in every task, and
    stop words are taken out of the counts, not of the text."""
    counts = corpus_terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return without_stop_words(counts, stop_words)


def top_vocabulary(counts: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent terms (ties by term) with 0-based ``term_index``.

    ``orderBy().limit(k)`` keeps a top-``k`` per task; only ``k`` rows meet.
    """
    top = top_k_global(counts, [F.col("n").desc(), F.col("term").asc()], k, rank_col="_pos")
    return top.select((F.col("_pos") - 1).cast("int").alias("term_index"), "term", "n")


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: ``terms[i]`` has feature position ``i``."""

    terms: list[str]

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def columns(self) -> list[str]:
        """The terms, or one empty term when no corpus gave any: feature
        stages need a column, and no document is left to fill it."""
        return self.terms or [""]


def fit_vocabulary(docs: DataFrame, stop_words: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE) -> Vocabulary:
    """Collect the top-``k`` vocabulary (at most ``k`` rows reach the driver)."""
    rows = top_vocabulary(word_counts(docs, stop_words), k).orderBy("term_index").collect()
    return Vocabulary([r.term for r in rows])


def restrict_to_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's unstripped tokens that are vocabulary terms, in order
    and with repeats; documents left with none are dropped."""
    terms = vocabulary.terms
    tokens = F.filter(split_on_spaces("narrative"), lambda t: t.isin(terms))
    return (docs.select("doc_id", "category", tokens.alias("tokens"))
            .where(F.size("tokens") > 0))


# ---------------------------------------------------------------- document statistics and TF-IDF

def document_count(restricted: DataFrame) -> DataFrame:
    return restricted.agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(restricted: DataFrame) -> DataFrame:
    """Documents containing each term (each document counts a term once)."""
    return (restricted.select(F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))


@dataclass(frozen=True)
class TfidfModel:
    """Fitted features: vocabulary and the IDF of each term found in a document."""

    vocabulary: Vocabulary
    idf: dict[str, float]
    doc_freq: dict[str, int]
    n_docs: int


def with_term_counts(restricted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``_len`` (token count), ``_idx`` (ascending feature positions of
    the document's distinct terms) and ``_n`` (their counts).

    Counting is MLlib's ``CountVectorizerModel`` over the fixed vocabulary: a
    JVM hash lookup per token, linear in the document's length, inside the
    row's own stage, so no shuffle by (document, term) is needed.
    """
    counter = CountVectorizerModel.from_vocabulary(vocabulary.columns, inputCol="tokens", outputCol="_counts")
    # One pass over the positions: the array is converted once, outside the lambdas.
    positioned = F.transform(vector_to_array("_counts"),
                             lambda n, i: F.struct(i.alias("idx"), n.cast("bigint").alias("n")))
    return (counter.transform(restricted)
            .withColumn("_len", F.size("tokens"))
            .withColumn("_present", F.filter(positioned, lambda p: p["n"] > 0))
            .withColumn("_idx", F.col("_present.idx"))
            .withColumn("_n", F.col("_present.n"))
            .drop("_counts", "_present"))


def _term_rows(restricted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, term_index, term, n, _len)`` per distinct term of each document."""
    terms = F.array(*[F.lit(t) for t in vocabulary.columns])
    counted = with_term_counts(restricted, vocabulary)
    return (counted.select("doc_id", "_len", F.inline(F.arrays_zip(F.col("_idx").alias("term_index"),
                                                                    F.col("_n").alias("n"))))
            .withColumn("term", terms[F.col("term_index")]))


def term_frequency(restricted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, term, n, tf)`` with ``tf = n / document length``."""
    return _term_rows(restricted, vocabulary).select(
        "doc_id", "term", "n", (F.col("n") / F.col("_len")).alias("tf"))


def _idf_array(model: TfidfModel) -> Column:
    """IDF by feature position as an array literal (0 for a term no document holds)."""
    return F.array(*[F.lit(float(model.idf.get(t, 0.0))) for t in model.vocabulary.columns])


def tfidf_weights(restricted: DataFrame, model: TfidfModel) -> DataFrame:
    """``(doc_id, term_index, term, tfidf)``: ``tf * idf`` per document term,
    with the IDF read from an array literal of the fitted model (no join)."""
    idf = _idf_array(model)
    return _term_rows(restricted, model.vocabulary).select(
        "doc_id", F.col("term_index").cast("int").alias("term_index"), "term",
        ((F.col("n") / F.col("_len")) * idf[F.col("term_index")]).alias("tfidf"))


def tfidf_arrays(restricted: DataFrame, model: TfidfModel) -> DataFrame:
    """Per document: ``size``, ascending ``indices`` and matching ``values``
    of its sparse TF-IDF vector, zeros kept."""
    idf = _idf_array(model)
    counted = with_term_counts(restricted, model.vocabulary)
    values = F.zip_with("_idx", "_n", lambda i, n: (n / F.col("_len")) * idf[i])
    return counted.select(
        "doc_id", "category",
        F.lit(model.vocabulary.size).cast("int").alias("size"),
        F.col("_idx").cast("array<int>").alias("indices"),
        values.alias("values"))


# ---------------------------------------------------------------- labels and split

@dataclass(frozen=True)
class LabelIndex:
    """Categories by falling document count: ``(category, label, n_docs)``."""

    table: DataFrame

    @property
    def num_classes(self) -> int:
        return self.table.count()


def split_assignment(doc_id: str | Column, label: str | Column | None, seed: int = 0,
                     fraction: float = 0.7, max_label: float | None = 17.0) -> Column:
    """``'train'`` when ``unit_hash(seed, doc_id) < fraction`` for the row's
    label (labels above ``max_label`` get fraction 0), else ``'test'``.

    A pure function of the id: the same row lands in the same part whatever
    the partitioning, and no sampling pass is needed.
    """
    u = unit_hash(seed, doc_id)
    frac = F.lit(fraction)
    if label is not None and max_label is not None:
        frac = F.when(as_column(label) <= max_label, F.lit(fraction)).otherwise(F.lit(0.0))
    return F.when(u < frac, F.lit("train")).otherwise(F.lit("test"))


# ---------------------------------------------------------------- the fitted feature pipeline

@dataclass(frozen=True)
class ComplaintFeatures:
    """Everything fitted from a corpus: vocabulary, IDF and labels."""

    tfidf: TfidfModel
    labels: LabelIndex

    @property
    def vocabulary(self) -> Vocabulary:
        return self.tfidf.vocabulary


def fit_idf_and_labels(restricted: DataFrame, vocabulary: Vocabulary) -> tuple[TfidfModel, LabelIndex]:
    """Document frequencies, the document count and the category labels from
    one pass over the restricted documents.

    Each document contributes one ``('term', t)`` key per distinct term and
    one ``('category', c)`` key.  Their grouped count (combined in every task)
    is written as a table; only its term rows, at most one for each term of
    the vocabulary, reach the driver.
    """
    spark = restricted.sparkSession
    keys = F.concat(
        F.transform(F.array_distinct("tokens"), lambda t: F.struct(F.lit("term").alias("kind"), t.alias("key"))),
        F.array(F.struct(F.lit("category").alias("kind"), F.col("category").alias("key"))))
    counts = spark.read.parquet(write_parquet(
        restricted.select(F.explode(keys).alias("k"))
        .groupBy(F.col("k.kind").alias("kind"), F.col("k.key").alias("key")).agg(F.count(F.lit(1)).alias("n")),
        new_work_dir(spark, "complaint-counts")))
    doc_freq = {r.key: r.n for r in counts.where("kind = 'term'").collect()}
    categories = counts.where("kind = 'category'").select(F.col("key").alias("category"), F.col("n").alias("n_docs"))
    n_docs = categories.agg(F.sum("n_docs")).first()[0] or 0
    labels = number_in_order(categories, [F.col("n_docs").desc(), F.col("category").asc()], "label")
    return (TfidfModel(vocabulary, {t: math.log(n_docs / df) for t, df in doc_freq.items()}, doc_freq, n_docs),
            LabelIndex(labels.select("category", F.col("label").cast("double").alias("label"), "n_docs")))


def fit_features(docs: DataFrame, stop_words: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE,
                 vocabulary: Vocabulary | None = None) -> ComplaintFeatures:
    """Fit vocabulary, IDF and labels over ``docs`` (parsed complaints) in two
    passes: one for the vocabulary, unless it is given, and one for everything
    that depends on it."""
    vocabulary = vocabulary or fit_vocabulary(docs, stop_words, k)
    tfidf, labels = fit_idf_and_labels(restrict_to_vocabulary(docs, vocabulary), vocabulary)
    return ComplaintFeatures(tfidf, labels)


def labelled_vectors(docs: DataFrame, features: ComplaintFeatures) -> DataFrame:
    """``(doc_id, category, label, size, indices, values)`` for each document
    with a vocabulary token and a known category."""
    restricted = restrict_to_vocabulary(docs, features.vocabulary)
    arrays = tfidf_arrays(restricted, features.tfidf)
    return (arrays.join(features.labels.table.select("category", "label"), "category")
            .select("doc_id", "category", "label", "size", "indices", "values"))


def train_test_split(vectors: DataFrame, seed: int = 0, fraction: float = 0.7,
                     max_label: float | None = 17.0) -> DataFrame:
    return vectors.withColumn("split", split_assignment("doc_id", "label", seed, fraction, max_label))


def class_distribution(split: DataFrame) -> DataFrame:
    """Documents per (subset, label) for 'all', 'train' and 'test' in one
    aggregation: each row is counted under its own part and under 'all'."""
    subsets = F.explode(F.array(F.lit("all"), F.col("split")))
    return (split.select(subsets.alias("subset"), "label")
            .groupBy("subset", "label").agg(F.count(F.lit(1)).alias("n")))


def distinct_test_set(split: DataFrame) -> DataFrame:
    """Distinct test (label, indices, values) rows equal to no training row.

    One aggregate over both parts: equal vectors combine in each task before
    the shuffle, so a vector that many short complaints share is no hot key.
    """
    cols = ["label", "indices", "values"]
    return (split.groupBy(*cols).agg(F.max(F.col("split") == "train").alias("trained_on"))
            .where(~F.col("trained_on")).select(*cols))


# ---------------------------------------------------------------- corpus reports

def complaint_duplicate_lines(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.min("line_no").alias("first_line_no"))
            .where(F.col("occurrences") >= 2))


def category_top_terms(docs: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` cleaned terms per category.  The (category, term) count is
    combined in each task; the per-category window keeps only ``k`` rows per
    task before its shuffle, so a category holding a third of the corpus
    never gathers its whole vocabulary in one task."""
    counts = corpus_terms(docs, keep=("category",)).groupBy("category", "term").agg(F.count(F.lit(1)).alias("n"))
    top = top_ranked_per_group(without_stop_words(counts, stop_words), ["category"], [F.col("n").desc(), F.col("term").asc()], k,
                               ranking="row_number")
    return top.select("category", F.col("rank").cast("int").alias("rank"), "term", "n")


def complaint_length_by_category(docs: DataFrame) -> DataFrame:
    words = count_words("narrative")
    return docs.select("category", words.alias("words")).groupBy("category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(F.col("words").cast("double")).alias("mean_words"),
        F.max("words").cast("bigint").alias("max_words"))


def monthly_term_trend(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per received month and vocabulary term, the number of valid complaints
    whose narrative holds the term (tokens matched as in the restriction to
    the vocabulary, each document counting a term once).  Counts combine in
    every task; at most one row per (month, term) is shuffled per task."""
    terms = vocabulary.terms
    tokens = F.array_distinct(F.filter(split_on_spaces("narrative"), lambda t: t.isin(terms)))
    return (docs.select(F.substring("received", 1, 7).alias("month"), F.explode(tokens).alias("term"))
            .groupBy("month", "term").agg(F.count(F.lit(1)).alias("documents")))


def monthly_complaints_by_category(docs: DataFrame) -> DataFrame:
    return (docs.select(F.substring("received", 1, 7).alias("month"), "category")
            .groupBy("month", "category").agg(F.count(F.lit(1)).alias("n")))


def approximate_vocabulary(docs: DataFrame, stop_words: DataFrame, k: int = DEFAULT_VOCABULARY_SIZE,
                           tracked: int = TRACKED_TERMS) -> DataFrame:
    """Approximate top-``k`` terms from a sketch of the most frequent ones.

    Every task sends one sketch of bounded size instead of its whole
    vocabulary, however long the tail of rare words is.
    """
    terms = without_stop_words(corpus_terms(docs), stop_words)
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("n_est"))


# ---------------------------------------------------------------- jobs over a folder of tables

def read_parsed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_complaints(read_table(spark, data_dir, "complaint_lines"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def fitted_corpus(spark: SparkSession, data_dir: str, k: int = DEFAULT_VOCABULARY_SIZE):
    docs = read_parsed_complaints(spark, data_dir)
    return docs, fit_features(docs, read_stop_words(spark, data_dir), k)


def run_parsed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parsed_complaints(spark, data_dir)


def run_complaint_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: write rejected lines with their reason, return the table."""
    dest = f"{new_work_dir(spark, 'complaint_rejects')}/quarantine"
    write_parquet(complaint_line_rejects(read_table(spark, data_dir, "complaint_lines")), dest)
    return spark.read.parquet(dest)


def run_complaint_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir))


def run_complaint_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vocabulary(word_counts(read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir)))


def _restricted_with_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Vocabulary]:
    docs = read_parsed_complaints(spark, data_dir)
    vocabulary = fit_vocabulary(docs, read_stop_words(spark, data_dir))
    return restrict_to_vocabulary(docs, vocabulary), vocabulary


def _restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _restricted_with_vocabulary(spark, data_dir)[0]


def run_vocabulary_restricted_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _restricted(spark, data_dir)


def run_complaint_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_count(_restricted(spark, data_dir))


def run_complaint_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_frequency(_restricted(spark, data_dir))


def run_complaint_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each vocabulary term that some document holds (at most one row a term)."""
    tfidf = fitted_corpus(spark, data_dir)[1].tfidf
    rows = [(t, i, tfidf.doc_freq[t], tfidf.idf[t]) for i, t in enumerate(tfidf.vocabulary.terms) if t in tfidf.idf]
    return spark.createDataFrame(rows, "term string, term_index int, doc_freq bigint, idf double")


def run_complaint_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_frequency(*_restricted_with_vocabulary(spark, data_dir))


def run_complaint_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, features = fitted_corpus(spark, data_dir)
    return tfidf_weights(restrict_to_vocabulary(docs, features.vocabulary), features.tfidf)


def run_complaint_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_corpus(spark, data_dir)[1].labels.table


def run_complaint_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, features = fitted_corpus(spark, data_dir)
    return labelled_vectors(docs, features)


def run_complaint_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, features = fitted_corpus(spark, data_dir)
    return train_test_split(labelled_vectors(docs, features)).select("doc_id", "label", "split")


def run_complaint_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, features = fitted_corpus(spark, data_dir)
    return class_distribution(train_test_split(labelled_vectors(docs, features)))


def run_complaint_distinct_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, features = fitted_corpus(spark, data_dir)
    return distinct_test_set(train_test_split(labelled_vectors(docs, features)))


def run_complaint_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_duplicate_lines(read_table(spark, data_dir, "complaint_lines"))


def run_category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_top_terms(read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir))


def run_complaint_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_length_by_category(read_parsed_complaints(spark, data_dir))


def run_monthly_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_parsed_complaints(spark, data_dir)
    return monthly_term_trend(docs, fit_vocabulary(docs, read_stop_words(spark, data_dir)))


def run_monthly_complaints_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_complaints_by_category(read_parsed_complaints(spark, data_dir))


def run_approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate_vocabulary(read_parsed_complaints(spark, data_dir), read_stop_words(spark, data_dir))


# ---------------------------------------------------------------- SQL statements of the results (DuckDB dialect)
# Independent statements of the deterministic text jobs over the raw tables,
# used to check them.  The character class lists the Unicode white space
# characters one by one, since DuckDB's \s covers ASCII white space only.

_DUCK_NOT_BLANK = (r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
                   r"\x{205F}\x{3000}]")
_DUCK_FIELDS = "SELECT line_no, line, string_split(line, ',') AS f FROM complaint_lines"
_DUCK_DOCS = f"""
    SELECT line_no AS doc_id, f[1] AS received, f[2] AS category, lower(f[3]) AS narrative
    FROM ({_DUCK_FIELDS})
    WHERE len(f) = 3 AND starts_with(f[1], '201') AND regexp_matches(f[3], '{_DUCK_NOT_BLANK}')"""
_DUCK_STOP = "SELECT word FROM stop_words WHERE word IS NOT NULL"
_DUCK_TERMS = f"""
    SELECT doc_id, category, regexp_replace(t, '[^a-zA-Z]+', '', 'g') AS term
    FROM (SELECT doc_id, category, unnest(string_split(narrative, ' ')) AS t FROM ({_DUCK_DOCS}))"""
_DUCK_COUNTS = f"""
    SELECT term, count(*) AS n FROM ({_DUCK_TERMS})
    WHERE term NOT IN ({_DUCK_STOP}) GROUP BY term"""
_DUCK_VOCABULARY = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index, term, n
    FROM ({_DUCK_COUNTS}) ORDER BY n DESC, term LIMIT {DEFAULT_VOCABULARY_SIZE}"""
_DUCK_POSITIONED = f"""
    SELECT doc_id, category, unnest(string_split(narrative, ' ')) AS t,
           generate_subscripts(string_split(narrative, ' '), 1) AS pos
    FROM ({_DUCK_DOCS})"""
_DUCK_RESTRICTED = f"""
    SELECT doc_id, category, list(t ORDER BY pos) AS tokens
    FROM ({_DUCK_POSITIONED}) WHERE t IN (SELECT term FROM ({_DUCK_VOCABULARY}))
    GROUP BY doc_id, category"""
_DUCK_DOC_TERMS = f"""
    SELECT doc_id, category, t AS term, count(*) AS n, max(len_) AS len_
    FROM (SELECT doc_id, category, unnest(tokens) AS t, len(tokens) AS len_ FROM ({_DUCK_RESTRICTED}))
    GROUP BY doc_id, category, t"""
_DUCK_DOC_FREQ = f"SELECT term, count(*) AS doc_freq FROM ({_DUCK_DOC_TERMS}) GROUP BY term"
_DUCK_N_DOCS = f"SELECT count(*) AS n_docs FROM ({_DUCK_RESTRICTED})"

PARSED_COMPLAINTS_SQL = _DUCK_DOCS
COMPLAINT_LINE_REJECTS_SQL = f"""
    SELECT line_no, line, reason FROM (
      SELECT line_no, line,
             CASE WHEN len(f) <> 3 THEN 'field_count'
                  WHEN NOT starts_with(f[1], '201') THEN 'date_prefix'
                  WHEN NOT regexp_matches(f[3], '{_DUCK_NOT_BLANK}') THEN 'blank_narrative' END AS reason
      FROM ({_DUCK_FIELDS}))
    WHERE reason IS NOT NULL"""
COMPLAINT_WORD_COUNTS_SQL = _DUCK_COUNTS
COMPLAINT_VOCABULARY_SQL = _DUCK_VOCABULARY
VOCABULARY_RESTRICTED_DOCS_SQL = _DUCK_RESTRICTED
COMPLAINT_DOCUMENT_COUNT_SQL = _DUCK_N_DOCS
COMPLAINT_DOCUMENT_FREQUENCY_SQL = _DUCK_DOC_FREQ
COMPLAINT_IDF_SQL = f"""
    SELECT d.term, v.term_index, d.doc_freq, ln((SELECT n_docs FROM ({_DUCK_N_DOCS})) / d.doc_freq) AS idf
    FROM ({_DUCK_DOC_FREQ}) d JOIN ({_DUCK_VOCABULARY}) v ON d.term = v.term"""
COMPLAINT_TERM_FREQUENCY_SQL = f"SELECT doc_id, term, n, n / len_ AS tf FROM ({_DUCK_DOC_TERMS})"
COMPLAINT_TFIDF_WEIGHTS_SQL = f"""
    SELECT t.doc_id, v.term_index, t.term,
           (t.n / t.len_) * ln((SELECT n_docs FROM ({_DUCK_N_DOCS})) / d.doc_freq) AS tfidf
    FROM ({_DUCK_DOC_TERMS}) t JOIN ({_DUCK_DOC_FREQ}) d USING (term) JOIN ({_DUCK_VOCABULARY}) v USING (term)"""
COMPLAINT_LABEL_INDEX_SQL = f"""
    SELECT category, CAST(row_number() OVER (ORDER BY n_docs DESC, category) - 1 AS DOUBLE) AS label, n_docs
    FROM (SELECT category, count(*) AS n_docs FROM ({_DUCK_RESTRICTED}) GROUP BY category)"""
COMPLAINT_DUPLICATE_LINES_SQL = """
    SELECT line, count(*) AS occurrences, min(line_no) AS first_line_no
    FROM complaint_lines GROUP BY line HAVING count(*) >= 2"""
CATEGORY_TOP_TERMS_SQL = f"""
    SELECT category, CAST(rank AS INTEGER) AS rank, term, n FROM (
      SELECT category, term, n, row_number() OVER (PARTITION BY category ORDER BY n DESC, term) AS rank
      FROM (SELECT category, term, count(*) AS n FROM ({_DUCK_TERMS})
            WHERE term NOT IN ({_DUCK_STOP}) GROUP BY category, term))
    WHERE rank <= 10"""
COMPLAINT_LENGTH_BY_CATEGORY_SQL = f"""
    SELECT category, count(*) AS documents, avg(words) AS mean_words, max(words) AS max_words
    FROM (SELECT category, len(regexp_extract_all(narrative, '{_DUCK_NOT_BLANK}+')) AS words FROM ({_DUCK_DOCS}))
    GROUP BY category"""
MONTHLY_COMPLAINTS_BY_CATEGORY_SQL = f"""
    SELECT substr(received, 1, 7) AS month, category, count(*) AS n FROM ({_DUCK_DOCS}) GROUP BY 1, 2"""
MONTHLY_TERM_TREND_SQL = f"""
    SELECT month, t AS term, count(*) AS documents FROM (
      SELECT DISTINCT d.doc_id, substr(d.received, 1, 7) AS month, p.t
      FROM ({_DUCK_POSITIONED}) p JOIN ({_DUCK_DOCS}) d USING (doc_id)
      WHERE p.t IN (SELECT term FROM ({_DUCK_VOCABULARY})))
    GROUP BY month, t"""
