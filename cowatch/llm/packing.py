"""Pack documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split. The result matches a single best-fit run over the
whole corpus, regardless of its size or partitioning: Spark computes a histogram of piece lengths,
which determines the placement of the n-th longest piece, and then joins pieces to it by rank.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.best_fit import PlacementRun, best_fit_decreasing
from cowatch.llm.rows import annotate
from cowatch.llm.texts import sanitized_text
from cowatch.llm.word_encoder import TOKEN_TYPE, worker_encoder
from cowatch.llm.workers import broadcast_vocabulary, prepare_workers
from cowatch.plans.ordering import with_position

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id`` and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``, as little-endian unsigned 32-bit integers. A null or empty text produces one
    piece containing only ``eod_token_id``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(documents.sparkSession)
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    bytes_per_token = TOKEN_TYPE.itemsize
    eod_bytes = eod_token_id.to_bytes(bytes_per_token, "little")
    bytes_per_piece = capacity * bytes_per_token

    @F.arrow_udf("array<binary>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = (
            ids + eod_bytes for ids in worker_encoder(vocabulary.value).encode(texts)
        )
        pieces = [
            [ids[i : i + bytes_per_piece] for i in range(0, len(ids), bytes_per_piece)]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    exploded_pieces = F.posexplode(tokenize_and_split(sanitized_text())).alias(
        "piece", "token_ids"
    )
    return documents.select("doc_id", exploded_pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / bytes_per_token).cast("long").alias("length"),
        "token_ids",
    )


def with_placement(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within it, both zero-based and gapless.

    Pieces of equal ``length`` are ordered by ``doc_id`` and ``piece``. The data collected and
    broadcast is bounded by ``capacity`` and does not grow with the corpus.
    """

    def compute_placement(df: DataFrame, row_id: Column) -> DataFrame:
        sort_cols = [F.desc("length"), "doc_id", "piece", "row"]
        ranked = with_position(
            df.select(row_id, "length", "doc_id", "piece"), "item", sort_cols, 0
        )
        length_counts = dict(ranked.groupBy("length").count().take(capacity + 1))
        runs = pa.Table.from_pylist(
            [run._asdict() for run in best_fit_decreasing(length_counts, capacity)],
            pa.schema({name: pa.int64() for name in PlacementRun._fields}),
        )
        return (
            ranked.join(F.broadcast(df.sparkSession.createDataFrame(runs)), "length")
            .filter("first_item <= item AND item < end_item")
            .selectExpr(
                "row",
                "first_bin + (item - first_item) DIV per_bin AS sequence_id",
                "filled + (item - first_item) % per_bin * length AS offset",
            )
        )

    return annotate(pieces, compute_placement)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``token_ids``, and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return placed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces.token_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )
