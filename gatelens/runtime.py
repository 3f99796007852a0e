"""Spark runtime helpers for fault-tolerant storage of intermediate results, partitioning and concurrency."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 2 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gatelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/gatelens-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory. Unlike a checkpoint, this allows column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(frame.sparkSession)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. A DataFrame that is already cached stays cached on exit."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target partition count.

    Local mode uses its fixed core count. A cluster may scale out, so it uses at least the shuffle partition count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local_mode(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` to one partition per core if it has fewer; otherwise return it unchanged."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores)
        if frame.rdd.getNumPartitions() < num_cores
        else frame
    )


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin if none are given, for a CPU-intensive stage on small data.

    Spark sizes partitions by bytes, which would give such a stage too little parallelism.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *keys)


def limit_python_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap. The limit is read at
    execution time, not when the query is built, so it is left set on the session.
    """
    if spark.conf.get(PYTHON_BATCH_SETTING, None) is None:
        spark.conf.set(PYTHON_BATCH_SETTING, PYTHON_BATCH_BYTES)


def compute_once(frame: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, preventing downstream filters from re-evaluating them.

    Predicate pushdown substitutes a column's full expression, such as the parsing of a line, for every reference
    to it in a filter. A generator such as ``inline`` acts as a pushdown barrier.
    """
    computed_df = frame.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    return computed_df.selectExpr(
        f"* EXCEPT ({', '.join(columns)})",
        f"inline(array(struct({', '.join(columns)})))",
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    Broadcasts use standard pickle, which only serializes classes by reference.
    """

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
