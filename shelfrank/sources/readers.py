"""Reading the input tables against their declared schemas.

Only the file footers are touched to check a table: the declared columns must
exist with a compatible type, and each is cast to its declared type inside
the scan's projection, so Parquet column pruning and filter pushdown still
apply. A required table or column that is missing stops the run; an optional
log that is absent, empty or incomplete is reported as skipped and yields
``None``, so the features it feeds drop out instead of turning null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.session import ship_package
from shelfrank.sources.schemas import SOURCES, TERM_LOGS, SourceSpec


class MissingInputError(RuntimeError):
    """A required table or column is absent or has an unusable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


def compatible(found: T.DataType, declared: T.DataType) -> bool:
    """Whether a column read as ``found`` can serve as ``declared``."""
    if isinstance(declared, T.StringType):
        return isinstance(found, T.StringType)
    if isinstance(declared, _INTEGRAL):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(found, _NUMERIC)
    if isinstance(declared, _TIMES):
        return isinstance(found, _TIMES)
    if isinstance(declared, T.DateType):
        return isinstance(found, (T.DateType,) + _TIMES)
    return found == declared


def _conform(name: str, found: T.DataType, declared: T.DataType) -> Column:
    col = F.col(name)
    if found == declared:
        return col
    if isinstance(declared, T.DateType):
        return F.to_date(col).alias(name)
    return col.cast(declared).alias(name)


@dataclass
class SourceStatus:
    """What the reader found for one table."""

    name: str
    path: str
    exists: bool
    found: dict[str, T.DataType]
    skipped_reason: str | None = None
    frame: DataFrame | None = None


class Sources:
    """The input tables of one run, read lazily from a folder or explicit paths.

    ``root/<name>.parquet`` is the default location of each table; ``paths``
    overrides single tables. Reads are cached per name so each table is
    planned once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        ship_package(spark)
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame | None] = {}
        self._status: dict[str, SourceStatus] = {}

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise MissingInputError(f"no path given for table {name}")
        return f"{self.root}/{name}.parquet"

    def status(self, name: str) -> SourceStatus:
        if name not in self._status:
            path = self.path(name)
            try:
                frame = self.spark.read.parquet(path)
                found = {f.name: f.dataType for f in frame.schema.fields}
                self._status[name] = SourceStatus(name, path, True, found, frame=frame)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
                    raise
                self._status[name] = SourceStatus(name, path, False, {})
        return self._status[name]

    def _read(self, spec: SourceSpec) -> tuple[DataFrame | None, str | None]:
        st = self.status(spec.name)
        if not st.exists:
            return None, "table absent"
        problems = []
        selected = []
        for col_name, declared in spec.columns:
            found = st.found.get(col_name)
            if found is None:
                if col_name not in spec.optional_columns:
                    problems.append(f"column {col_name} absent")
                continue
            if not compatible(found, declared):
                problems.append(f"column {col_name} is {found.simpleString()}")
                continue
            selected.append(_conform(col_name, found, declared))
        if problems:
            return None, "; ".join(problems)
        return st.frame.select(*selected), None

    def load(self, name: str) -> DataFrame:
        """A required table; raises :class:`MissingInputError` when unusable."""
        if name not in self._frames:
            spec = SOURCES[name]
            frame, reason = self._read(spec)
            if frame is None:
                raise MissingInputError(f"{name}: {reason}")
            self._frames[name] = frame
        frame = self._frames[name]
        assert frame is not None
        return frame

    def optional(self, name: str) -> DataFrame | None:
        """An optional log, or ``None`` when it is absent, incomplete or empty."""
        if name not in self._frames:
            spec = SOURCES.get(name) or TERM_LOGS[name]
            frame, reason = self._read(spec)
            if frame is not None and frame.isEmpty():
                frame, reason = None, "no rows"
            if frame is None:
                self._status[name].skipped_reason = reason
            self._frames[name] = frame
        return self._frames[name]

    def table(self, name: str) -> DataFrame | None:
        """Required tables raise when unusable; optional ones may be ``None``."""
        return self.load(name) if SOURCES[name].required else self.optional(name)
