"""An output folder whose files are replaced atomically, one run at a time."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from keepline.settings import DEFAULTS, Settings
from keepline.sources.csv_files import read_csv
from keepline.sources.files import Location, UniqueFolder
from keepline.sources.journal import Journal
from keepline.sources.schemas import InputError, TableSpec

_STAGING_FOLDER = "runs"


class PublishedRuns:
    """Publishes runs by staging their outputs and committing a manifest that lists them.

    After the commit, superseded outputs move to ``replaced``, and only then do the staged outputs
    move to their final paths. The top-level folder therefore never mixes two runs, and ``find``
    resolves to one complete run no matter where a job was interrupted.
    """

    def __init__(self, output: Location):
        self._output = output
        self._manifests = Journal(output / "manifests")

    def run_date(self) -> date | None:
        """Return the snapshot date of the run that trained the current model, or None if there is none."""
        iso_date = (self._manifests.latest() or {}).get("run_date")
        return date.fromisoformat(iso_date) if iso_date else None

    def find(self, name: str) -> Location:
        """Locate the named output of the current run, falling back to one written by a standalone job."""
        run_folder = (self._manifests.latest() or {"outputs": {}})["outputs"].get(name)
        if run_folder and (self._output / run_folder / name).exists():
            return self._output / run_folder / name
        if not (run_folder or (self._output / name).is_finished()):
            raise InputError(f"{self._output} holds no finished {name}")
        return self._output / name

    def read(self, spec: TableSpec, settings: Settings) -> DataFrame:
        """Read a published table. Its values are precomputed, so settings that would change them are rejected."""
        defaults = replace(DEFAULTS, csv=settings.csv)
        if overridden := [
            name
            for name, value in vars(settings).items()
            if value != getattr(defaults, name)
        ]:
            raise InputError(
                f"the published {spec.name} is used as it is, so {', '.join(overridden)} cannot be set"
            )
        return read_csv(self.find(spec.name), spec)

    def commit(
        self, folder: str, run_date: date | None = None, keeping: Collection[str] = ()
    ) -> None:
        """Publish the outputs in this subfolder, retaining the previous outputs named in ``keeping``."""
        previous = self._manifests.latest() or {
            "run_date": None,
            "outputs": {},
            "withdrawn": [],
        }
        outputs = {
            name: run_folder
            for name, run_folder in previous["outputs"].items()
            if name in keeping
        }
        outputs |= dict.fromkeys((self._output / folder).names(), folder)
        withdrawn = sorted(
            {*previous["outputs"], *previous["withdrawn"]} - {*outputs, *keeping}
        )
        iso_date = str(run_date) if run_date else previous["run_date"]
        self._manifests.append(
            {"run_date": iso_date, "outputs": outputs, "withdrawn": withdrawn}
        )

        staged = {
            name: run_folder
            for name, run_folder in outputs.items()
            if (self._output / run_folder / name).exists()
        }
        for name in [*withdrawn, *staged]:
            if (self._output / name).exists():
                (self._output / name).rename_to(
                    self._output / "replaced" / str(len(self._manifests) - 1) / name
                )
        for name, run_folder in staged.items():
            if run_folder.startswith(f"{_STAGING_FOLDER}/"):
                (self._output / run_folder / name).rename_to(self._output / name)

    @contextmanager
    def new_run(
        self, run_date: date | None = None, keeping: Collection[str] = ()
    ) -> Iterator[Location]:
        """Yield a staging folder for a run, and commit it if the block exits without an error."""
        folder = UniqueFolder(self._output / _STAGING_FOLDER, "run")
        try:
            yield folder
        except BaseException:
            folder.remove()
            raise
        self.commit(f"{_STAGING_FOLDER}/{folder.name}", run_date, keeping)
        folder.remove()
