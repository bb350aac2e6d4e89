"""Running this package's Python and NumPy code on executors, in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from maintlens.functions.basics import ColumnOrName
from maintlens.llm.scratch import resolve_hadoop_path
from maintlens.workspace import new_scratch_path

# As Python objects a batch of text takes many times its size, so Spark's default of 64 MB is too much.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_prepared_apps: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on executors, and lower the Arrow batch size unless the session sets one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _prepare_lock:
        # A package that isn't a folder was imported from an archive, which Spark has shipped already.
        if context.applicationId in _prepared_apps or not package.is_dir():
            return
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        files, path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, package.name)}.zip"
        )
        stream = files.create(path, False)
        stream.write(packed.getvalue())
        stream.close()
        context.addPyFile(path.toString())
        _prepared_apps.add(context.applicationId)


def apply_batch_udf(
    function: Callable[..., pa.Array], result_type: str, *columns: ColumnOrName
) -> Column:
    """A column that ``function`` computes from whole Arrow arrays."""
    prepare_workers(SparkSession.active())

    def compute(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    compute.__name__ = _name(function)
    return F.arrow_udf(compute, result_type)(*columns)


def apply_row_udf(
    function: Callable, result_type: str, *columns: ColumnOrName
) -> Column:
    """A column that ``function`` computes from each row's values, for work that is long within one value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    compute.__name__ = _name(function)
    return apply_batch_udf(compute, result_type, *columns)


def _name(function: Callable) -> str:
    """What query plans call the function, which may be a ``partial``."""
    return getattr(function, "func", function).__name__


class WordCache:
    """Encodes texts word by word, and only the words that it hasn't seen lately.

    ``encode`` gives the bytes for each of a list of words. The cache starts afresh at about ``max_bytes``.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], max_bytes: int = 96 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known = self._nothing()

    def joined(self, texts: pa.ListArray) -> pa.BinaryArray:
        """For each list of words, their bytes end to end. Only unseen words become Python objects."""
        if self._known.get_total_buffer_size() > self._max_bytes:
            self._known = self._nothing()
        uses = texts.flatten().dictionary_encode()
        wanted = self._known.filter(
            pc.is_in(self._known["word"], value_set=uses.dictionary)
        )
        unseen = uses.dictionary.filter(
            pc.invert(pc.is_in(uses.dictionary, value_set=wanted["word"]))
        )
        fresh = pa.table(
            [unseen, list(self._encode(unseen.to_numpy(False).tolist()))],
            schema=self._known.schema,
        )
        self._known = pa.concat_tables([self._known, fresh])

        wanted = pa.concat_tables([wanted, fresh])
        encoded = (
            wanted["bytes"]
            .combine_chunks()
            .take(pc.index_in(uses.dictionary, value_set=wanted["word"]))
        )
        edges = pc.subtract(texts.offsets, texts.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(edges, encoded.take(uses.indices)), b""
        )

    @staticmethod
    def _nothing() -> pa.Table:
        return pa.schema({"word": pa.string(), "bytes": pa.binary()}).empty_table()
