"""Atomic replacement of a folder's contents without deleting previous versions."""

from collections.abc import Callable
from dataclasses import dataclass

from motewatch.folders import Folder

_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class GenerationStore:
    """Versioned subfolders of ``root``, where the highest-numbered generation is current.

    A new generation becomes visible only once it is fully written. Queries still reading
    the previous generation are unaffected.
    """

    root: Folder

    def all(self) -> list[Folder]:
        """Return all existing generations, oldest first."""
        return self.root.children(_GENERATION_PREFIX)

    def current(self) -> Folder:
        return self._numbered(max(self._last_number(), 1))

    def upcoming(self) -> Folder:
        """Return the next generation's folder, which supersedes the current one once created."""
        return self._numbered(self._last_number() + 1)

    def replace(self, write_fn: Callable[[Folder], None]) -> None:
        """Write the next generation with ``write_fn``, then make it current."""
        self.upcoming().create_once(write_fn)

    def retired(self) -> list[Folder]:
        """Return the superseded generations, which a retention policy can delete."""
        return self.all()[:-1]

    def _last_number(self) -> int:
        existing = self.all()
        return (
            int(existing[-1].name.removeprefix(_GENERATION_PREFIX)) if existing else 0
        )

    def _numbered(self, number: int) -> Folder:
        return self.root / f"{_GENERATION_PREFIX}{number:06d}"
