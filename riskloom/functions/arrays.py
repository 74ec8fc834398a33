"""Arrow and NumPy interop for matrix operations that Spark's built-in expressions do not support."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or np.any(vectors.value_lengths().to_numpy() != n_features):
        raise ValueError(f"Every feature vector must have {n_features} items.")
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat_values.astype(np.float64, copy=False).reshape(len(vectors), n_features)


def to_list_array(
    flat_values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``flat_values`` into consecutive rows of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat_values)


def packed(table: pa.Table) -> bytes:
    """Serialize a size-bounded table to compressed Arrow IPC bytes, which Spark transfers far more cheaply than rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_tables(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize and concatenate one or more ``packed`` tables with the same schema."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    )


def arrow_batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function as a vectorized UDF over Arrow batches.

    It is marked non-deterministic only to stop the optimiser from copying the call into filters and
    evaluating it twice.
    """
    return F.arrow_udf(
        lambda *columns: function(*columns), return_type
    ).asNondeterministic()


def broadcast_object(spark: SparkSession, value) -> Broadcast:
    """Broadcast an instance of one of this package's classes. The caller is responsible for checking its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles to the wrapped value, even where its class cannot be imported."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
