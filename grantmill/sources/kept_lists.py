"""Manually curated lists that override values otherwise derived from an agency's extracts.

Lists are CSV files with a header, located in ``<agency>/<list>``. Extra columns and duplicate or empty entries are
ignored. An agency without a list falls back to the default rule, whereas an empty list means there are no entries.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from grantmill.errors import TableSchemaError, ExtractSchemaError
from grantmill.functions.tax_numbers import read_tax_number
from grantmill.operators.joins import union_by_name
from grantmill.sources.csv_files import CsvFolders, list_agency_folders
from grantmill.sources.locations import Location
from grantmill.sources.schemas import LONG, TEXT
from grantmill.vocabulary import RATIOS

# The ratios used as features, the suppliers classified as consultants, and the projects that are closing.
CHOSEN_RATIOS, CONSULTANTS, CLOSING_PROJECTS = LISTS = (
    "ratios",
    "consultants",
    "closing_projects",
)

# The name and type of the column that holds each list's entries.
_LIST_ENTRY_SCHEMAS = {
    CHOSEN_RATIOS: {"ratio": TEXT},
    CONSULTANTS: {"nif": TEXT},
    CLOSING_PROJECTS: {"n_proj": LONG},
}


class CuratedLists:
    """The curated lists in ``folder``, optionally filtered to one agency. Empty if no folder is given."""

    def __init__(self, folder: Location | None = None, agency: str | None = None):
        if folder and not folder.is_folder():
            raise ExtractSchemaError(f"there is no folder of lists at {folder.path}")
        self._folders = list_agency_folders(folder, agency) if folder else {}
        if unknown := [
            location.path
            for (_, name), location in self._folders.items()
            if name not in LISTS
        ]:
            raise ExtractSchemaError(f"{unknown[0]} is none of the lists {LISTS}")

    def folders(self, name: str) -> dict[str, Location]:
        """Return the list's directory for each agency that provides it."""
        return {
            agency: folder
            for (agency, list_name), folder in self._folders.items()
            if list_name == name
        }

    def entries(self, name: str) -> DataFrame:
        """Return the list's distinct entries per ``agency``. At least one agency must provide the list."""
        agency_folders = self.folders(name).items()
        df = union_by_name(
            self._files.read(folder, _LIST_ENTRY_SCHEMAS[name]).withColumn(
                "agency", lit(agency)
            )
            for agency, folder in agency_folders
        )
        normalized_df = (
            df.withColumn("nif", read_tax_number(col("nif")))
            if name == CONSULTANTS
            else df
        )
        return normalized_df.dropna().distinct()

    def instead_of(self, derived_df: DataFrame, name: str) -> DataFrame:
        """Override ``derived_df`` with the curated entries for each agency that provides the list."""
        if not self.folders(name):
            return derived_df
        return derived_df.where(~col("agency").isin(*self.folders(name))).unionByName(
            self.entries(name)
        )

    @cached_property
    def ratios(self) -> dict[str, Sequence[str]]:
        """The ratios of each agency that lists them, in ``RATIOS`` order. Raises on an unknown ratio."""
        if not self.folders(CHOSEN_RATIOS):
            return {}
        entries = self.entries(CHOSEN_RATIOS)
        if unknown := entries.where(~col("ratio").isin(*RATIOS)).first():
            raise TableSchemaError(
                f"agency {unknown.agency} lists the ratio {unknown.ratio!r}, which the accounts lack"
            )
        listed = set(entries.select("agency", "ratio").collect())
        return {
            agency: [name for name in RATIOS if (agency, name) in listed]
            for agency in self.folders(CHOSEN_RATIOS)
        }

    @cached_property
    def _files(self) -> CsvFolders:
        return CsvFolders(list(self._folders.values()))
