"""Read and write input tables, each stored as a Parquet or CSV file or a folder of such files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from keepline.settings import DEFAULTS, CsvLayout
from keepline.sources.csv_files import read_csv, estimate_rows_per_file, write_csv
from keepline.sources.files import Location, TemporaryFolder
from keepline.sources.schemas import InputError, TableSpec, require_columns


def find_table(folder: Location, spec: TableSpec) -> Location | None:
    """Locate a table at ``<name>.parquet``, ``<name>.csv`` or a folder ``<name>``, or return None."""
    for name in (spec.name, *spec.other_names):
        for suffix in (".parquet", ".csv", ""):
            source = folder / f"{name}{suffix}"
            if source.exists():
                return source
    return None


def require_table(folder: Location, spec: TableSpec) -> Location:
    """Locate a table, raising ``InputError`` if it is missing."""
    source = find_table(folder, spec)
    if source is None:
        raise InputError(f"{spec.name} is missing from {folder}")
    return source


def is_csv_table(source: Location) -> bool:
    """Return whether a table is stored as CSV rather than Parquet."""
    if source.path.endswith(".parquet"):
        return False
    return source.path.endswith(".csv") or source.holds("*.csv*")


def read_table_all_columns(
    folder: Location, spec: TableSpec, csv: CsvLayout = DEFAULTS.csv
) -> DataFrame:
    """Read all columns of a table and validate that the required ones are present."""
    source = require_table(folder, spec)
    if (
        not source.is_file()
        and (source / "_temporary").exists()
        and not source.is_finished()
    ):
        raise InputError(f"{spec.name} in {folder} is only half written")
    df = (
        read_csv(source, spec, csv)
        if is_csv_table(source)
        else folder.spark.read.parquet(source.path)
    )
    require_columns(spec.name, df.columns, spec.required)
    return df


def read_table(
    folder: Location, spec: TableSpec, csv: CsvLayout = DEFAULTS.csv
) -> DataFrame:
    """Read only a table's declared columns, so extra ones cannot cause name collisions in a join."""
    df = read_table_all_columns(folder, spec, csv)
    return df.select(*(name for name in spec.columns if name in df.columns))


def read_tables(
    folder: Location, specs: Sequence[TableSpec], csv: CsvLayout = DEFAULTS.csv
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name. All validation failures are reported in one ``InputError``."""
    tables, errors = {}, []
    for spec in specs:
        try:
            tables[spec.name] = read_table(folder, spec, csv)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))
    return tables


def write_tables_if_absent(
    folder: Location, specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> bool:
    """Write a set of tables as CSV unless they already exist, and return whether they were written.

    An incomplete or partially written set is rejected, so tables from different sources never mix.
    Tables are staged and renamed only once all are complete, so an interrupted write publishes none.
    """
    sources = {spec.name: find_table(folder, spec) for spec in specs}
    if any(sources.values()):
        incomplete = [
            name
            for name, source in sources.items()
            if source is None or not (source.is_file() or source.is_finished())
        ]
        if incomplete:
            raise InputError(
                f"{folder} is partly set up; missing or unfinished: {', '.join(incomplete)}"
            )
        return False

    staging = TemporaryFolder(folder, "_staging")
    for name in sources:
        write_csv(tables[name], staging / name, estimate_rows_per_file(tables[name]))
    for name in sources:
        (staging / name).rename_to(folder / name)
    return True
