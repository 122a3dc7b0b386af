"""Queries that apply each operator to a full snapshot table, as functions of ``(spark, folder)``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import (
    chat,
    graph_search,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    token_store,
)
from channelmart.llm.clustering import KMeans, cluster_vectors
from channelmart.llm.collocations import mine_collocations
from channelmart.llm.columns import nested_literal
from channelmart.llm.grid_join import grid_join
from channelmart.llm.jaccard_join import jaccard_join
from channelmart.llm.line_dedup import drop_repeated_lines
from channelmart.llm.pii_candidates import BASE_KINDS
from channelmart.llm.pii_examples import generate_synthetic_examples
from channelmart.llm.tokens import ID_TYPE, read_tokenizer
from channelmart.session import configure, create_scratch_folder
from channelmart.sources.files import repartition_for_parallelism

TOKENIZER = "byte_bpe_50k.json"

# Source numbers by domain, and the training mixture configuration.
_SOURCES = {
    "web": range(8),
    "news": range(8, 13),
    "books": range(13, 17),
    "wiki": range(17, 20),
}
RECIPE = mixing.MixtureConfig(
    domain_of_source={
        f"src{n}": domain for domain, numbers in _SOURCES.items() for n in numbers
    },
    domain_weights={"web": 7, "news": 4, "books": 4, "wiki": 5},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 3},
    share=0.8,
    max_epochs=2,
)

_ID_COLUMNS = {
    "documents": "doc_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = f"{folder}/{table}.parquet"
    return repartition_for_parallelism(
        configure(spark).read.parquet(path), path, _ID_COLUMNS[table]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mixture, with one row per document and epoch in which it is used."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"), RECIPE)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag."""
    documents = read(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.fit_quality_model(documents))
    return scored.select("doc_id", "quality_score", "keep")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are a prefix of another, and render the rest for training."""
    return chat.render_chats(
        chat.deduplicate_conversations(read(spark, folder, "conversations"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = packing.tokenize_and_split(
        read(spark, folder, "documents"), read_tokenizer(TOKENIZER)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count."""
    return jaccard_join(read(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through a token store, returning offsets, lengths and checksums."""
    store_path = create_scratch_folder(spark, "tokens")
    token_store.write_token_store(
        read(spark, folder, "documents"), store_path, read_tokenizer(TOKENIZER)
    )
    return token_store.read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    return pii.find_personal_data(read(spark, folder, "documents"), model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, most restrictive category and matching sentences."""
    return licenses.scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        F.array_join("license_scan.licenses", ",").alias("licenses"),
        "license_scan.category",
        F.array_join("license_scan.sentences", ",").alias("sentences"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine threshold 0.95, connected component and keep flag."""
    return grid_join(read(spark, folder, "embeddings"), threshold=0.95)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector with an id divisible by 20."""
    embeddings = read(spark, folder, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % 20 == 0)
    return graph_search.search(
        graph_search.build_index(embeddings), query_vectors, k=20
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_BARE_LINE_SQL = r"regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
DEDUPLICATED_LINES_SQL = f"""
WITH lines AS (
    SELECT *, {_ascii_lower_sql(_BARE_LINE_SQL)} AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(keeper, doc_id)), ''
       )) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's k-means cluster (k=8), with inertias and a final centroid digest."""
    result = cluster_vectors(
        read(spark, folder, "embeddings"), KMeans(dimensions=64, seed=3)
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    digest = nested_literal(digests, "array<string>")[F.col("cluster")]
    return result.with_inertia().withColumn("centroid_sha256", digest)


def _assignment_sql(step: int) -> str:
    return f"""
    members_{step} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
        FROM points JOIN centroids_{step} USING (axis) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )"""


def _iteration_sql(step: int) -> str:
    return f"""{_assignment_sql(step)},
    centroids_{step + 1} AS MATERIALIZED (
        SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
        FROM centroids_{step} LEFT JOIN (
            SELECT cluster, axis, sum(x) AS total, count(*) AS n
            FROM points JOIN members_{step} USING (vec_id) GROUP BY ALL
        ) USING (cluster, axis)
    )"""


VECTOR_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x for x in embedding if isfinite(x)]) = 64
), centroids_0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster,
           axis, x AS centre
    FROM points QUALIFY cluster < 8
), {",".join(map(_iteration_sql, range(10)))}, {_assignment_sql(10)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members_10 JOIN (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster
) USING (cluster)
"""


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring collocations of two to four words."""
    return mine_collocations(read(spark, folder, "documents"))


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_ascii_lower_sql("text")}, '[.,;:!?\n-\r]')) AS piece
        FROM documents
    )
), windows AS (
    SELECT lang, unnest([words[i:i + 3] for i in range(1, len(words) + 1)]) AS ahead FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, ahead[:size] AS words, count(*) AS a
    FROM windows, range(1, 5) sizes(size) WHERE size <= len(ahead) GROUP BY ALL HAVING a >= 30
), scored AS (
    SELECT whole.*, head.a AS l, tail.a AS r,
           (2000000::HUGEINT * whole.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), nested AS (
    SELECT lang, counts.words[low:high] AS words, max(a) AS longer
    FROM counts, range(1, 5) lows(low), range(1, 5) highs(high)
    WHERE low < high AND high <= len(counts.words) AND high - low + 1 < len(counts.words)
    GROUP BY 1, 2
), spelled AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored LEFT JOIN nested USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM spelled JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
