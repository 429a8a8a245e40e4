"""Read the per-project CSV files supplied by other teams, which have no fixed schema.

The files are stored under ``<agency>/<origin>``. Only ``n_proj`` and the annulment file's ``anulado`` label are known
in advance. Every other column is named after its header and cast to the narrowest lossless type. Types are inferred
per agency, so one agency's files never affect another agency's values.
"""

from pyspark.sql import DataFrame

from grantmill.functions.names import folded, make_unique_name, to_safe_column_names
from grantmill.operators.column_types import with_lossless_types
from grantmill.operators.columns import ADDED_SUFFIX
from grantmill.session import map_concurrently
from grantmill.sources.csv_files import CsvFolders, list_agency_folders
from grantmill.sources.locations import Location
from grantmill.sources.schemas import INT, LONG


class SuppliedFiles:
    """Reader for the files of one ``origin``, such as ``annulments``, for one agency or for all agencies."""

    def __init__(self, folder: Location, origin: str, agency: str | None = None):
        self.spark = folder.spark
        self.known = (
            {"n_proj": LONG, "anulado": INT}
            if origin == "annulments"
            else {"n_proj": LONG}
        )
        self.folders = {
            agency_name: path
            for (agency_name, name), path in list_agency_folders(folder, agency).items()
            if name == origin
        }

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame per agency, known columns first. A header colliding with ``agency`` gets a ``_y`` suffix."""
        if not self.folders:
            return {}
        csv_folders = CsvFolders(list(self.folders.values()))
        return map_concurrently(
            self.spark,
            lambda agency: self._read(csv_folders, self.folders[agency]),
            self.folders,
        )

    def _read(self, csv_folders: CsvFolders, folder: Location) -> DataFrame:
        headers = [
            header
            for header in csv_folders.headings(folder)
            if header not in self.known
        ]
        name_by_header = to_safe_column_names(headers)
        column_names = [
            (
                make_unique_name(name, ADDED_SUFFIX, name_by_header.values())
                if folded(name) in ("agency", *self.known)
                else name
            )
            for name in map(name_by_header.get, headers)
        ]
        return with_lossless_types(
            csv_folders.read(folder, self.known, headers).toDF(
                *self.known, *column_names
            ),
            column_names,
        )
