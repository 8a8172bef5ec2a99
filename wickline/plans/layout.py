"""Directory layout for job outputs."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Lake:
    """The path of each table in the data lake."""

    raw: str
    clean: str
    features: str
    models: str
    exports: str
    predictions: str
    signals: str
    answers: str
    board: str
    by_asset: str
    accepted: str
    quarantine: str
    reports: str
    streams: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Create a layout with one subfolder of `root` per table."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))
