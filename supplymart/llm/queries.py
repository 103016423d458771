"""Queries running each operator on a corpus directory with production parameters, and equivalent SQL where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.boilerplate import strip_boilerplate
from supplymart.llm.corpus import Corpus, get_training_vocabulary
from supplymart.llm.decontamination import find_contamination
from supplymart.llm.language import train_language_model
from supplymart.llm.learning import is_held_out
from supplymart.llm.licenses import scan_licenses
from supplymart.llm.neighbours import quantize, top_inner_products
from supplymart.llm.packing import SEQUENCE_TOKENS, pack
from supplymart.llm.quality import QUALITY_THRESHOLD, train_quality
from supplymart.llm.sharding import assign_shards
from supplymart.llm.simhash import find_near_duplicate_groups
from supplymart.llm.tokens import tokenize_and_chunk
from supplymart.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 4096-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        Corpus(spark, data_dir).documents(), get_training_vocabulary(), SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantized to steps of 1 / 1024."""
    embeddings = Corpus(spark, data_dir).read("embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines repeated on many pages of its host, using `source` as the host."""
    cleaned = strip_boilerplate(
        Corpus(spark, data_dir).documents(), host=F.col("source")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), totals AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, content) AS pages
    FROM (SELECT DISTINCT doc_id, source, content FROM lines WHERE content <> '') JOIN totals USING (source)
), copies AS (
    SELECT doc_id FROM counted WHERE pages < 5 OR 20 * pages <= total GROUP BY doc_id
    HAVING 2 * sum(strlen(content)) FILTER (pages >= 5 AND 100 * pages > total) > sum(strlen(content))
), boilerplate AS (
    SELECT source, content FROM counted
    WHERE pages >= 5 AND 100 * pages > total AND (20 * pages > total OR doc_id NOT IN (FROM copies))
    GROUP BY source, content, pages, total HAVING count(*) >= 5 AND 100 * count(*) > total OR 2 * count(*) > pages
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN boilerplate USING (source, content) GROUP BY doc_id
), cleaned AS (
    SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, lang, source
    FROM documents LEFT JOIN kept USING (doc_id)
)
SELECT *, length(text) AS n_chars FROM cleaned
"""


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a hash slot and one of 256 shards."""
    return assign_shards(Corpus(spark, data_dir).read("documents"), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item ids."""
    corpus = Corpus(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(corpus.documents(), corpus.read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (SELECT id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 8, 2))) AS start
          FROM split WHERE is_item AND len(words) > 0)
), placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split WHERE NOT is_item
), ahead AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT doc_id, start, size, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = train_toxicity(corpus.read("documents"), corpus.training_labels("toxic"))
    return _with_predictions(
        corpus.documents(), model.score(F.col("text")), TOXICITY_THRESHOLD
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(Corpus(spark, data_dir).documents())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, using a model trained without the held-out documents."""
    corpus = Corpus(spark, data_dir)
    model = train_language_model(corpus.read("documents").filter(~is_held_out()))
    predictions = corpus.documents().select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = train_quality(corpus.documents(), corpus.training_labels("quality"))
    return _with_predictions(
        corpus.documents(), model.score(F.col("text")), QUALITY_THRESHOLD
    )


def _with_predictions(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
