"""Pack tokenised documents into training sequences with little padding.

``split_into_pieces`` splits the documents, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates them. Packing uses best-fit decreasing over the whole corpus,
regardless of how it is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.best_fit import best_fit_decreasing
from tickertide.llm.chunks import ID_TYPE
from tickertide.llm.tokenizing import DocumentTokenizer
from tickertide.operators.joins import lookup_join
from tickertide.operators.ordering import with_global_index
from tickertide.session import ship_package
from tickertide.sources.scratch import stage

CONTEXT_LENGTH = 4096

_ID_BYTES = ID_TYPE.itemsize


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Split each document into full context windows and a remainder. Documents that fit are not split.

    A piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, its packed ``ids``
    and ``doc_tokens``. A null or empty text yields one piece containing the end token. Every row counts
    as a document, including duplicates and rows with null ids. Only the ``doc_id`` and ``text``
    columns are read.
    """
    n_tokens = (F.octet_length("ids") / _ID_BYTES).cast("long")
    pieces = F.transform(
        F.sequence(F.lit(0).cast("long"), n_tokens - 1, F.lit(window)),
        lambda start: F.struct(
            start.alias("start"),
            F.least(n_tokens - start, F.lit(window)).alias("length"),
            F.substring(
                "ids", (start * _ID_BYTES + 1).cast("int"), window * _ID_BYTES
            ).alias("ids"),
            n_tokens.alias("doc_tokens"),
        ),
    )
    return docs.select("doc_id", tokenizer.ids("text").alias("ids")).select(
        "doc_id", F.inline_outer(pieces)
    )


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Packing depends only on ``length``, which must be from 1 to ``window``. Pieces of equal length are
    ordered by a hash of all their columns, which mixes the documents deterministically. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Other columns are passed through without going
    through the sort, and only one count per length is collected to the driver.
    """
    # Clamp out-of-range lengths to 0 or window + 1 to bound the number of counts collected.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(window + 1))
    pieces = stage(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("piece_no"),
            clamped_length.alias("length"),
            F.xxhash64("*").alias("lot"),
        ),
        compression="zstd",
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    first_piece, first_window, per_window, first_offset = (
        np.array(list(best_fit_decreasing(length_counts, window)), np.int64)
        .reshape(-1, 4)
        .T
    )

    def get_placements(positions: pa.Array, lengths: pa.Array) -> pa.Array:
        run = np.searchsorted(first_piece, positions.to_numpy(), "right") - 1
        windows, slots = np.divmod(
            positions.to_numpy() - first_piece[run], per_window[run]
        )
        columns = [
            first_window[run] + windows,
            first_offset[run] + slots * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ship_package()
    indexed = with_global_index(
        pieces.drop("piece"), [F.desc("length"), "lot", "piece_no"]
    )
    placement = F.arrow_udf(get_placements, "struct<sequence_id long, offset long>")(
        "position", "length"
    )
    packed = lookup_join(
        pieces, indexed.select("piece_no", placement.alias("place")), ["piece_no"]
    )
    return packed.select("piece.*", "place.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its packed ``ids``, ``n_tokens`` and its pieces' ``offsets``.

    The ids are padded to ``window`` with ``pad_id``, unless ``n_tokens`` is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array([pad_id], ID_TYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
