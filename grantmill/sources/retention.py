"""Find table versions that are no longer read. Deleting them is left to the storage owner."""

from collections.abc import Iterator

from grantmill.sources.change_log import ChangeLog
from grantmill.sources.locations import Location
from grantmill.sources.stored_table import StoredTable
from grantmill.sources.versions import Versions, is_version_name


def find_superseded_folders(folder: Location) -> Iterator[Location]:
    """Yield the folders of replaced, compacted and abandoned versions for all tables under ``folder``.

    A version newer than its table's latest commit may still be in progress, so it is never listed.
    """
    subfolders = [child for child in folder.children() if child.is_folder()]
    version_dirs = [child for child in subfolders if is_version_name(child.name)]
    if not version_dirs:
        for subfolder in subfolders:
            yield from find_superseded_folders(subfolder)
    elif latest := next(Versions(folder).newest_first(), None):
        if "batch" in latest.facts:
            active_names = ChangeLog(folder).needed_writes()
        else:
            active_names = {
                version.folder.name
                for version in StoredTable(folder).in_force().values()
            }
        yield from (
            path
            for path in version_dirs
            if path.name < latest.folder.name and path.name not in active_names
        )
