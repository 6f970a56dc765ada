"""Where a fire mart keeps its tables, checkpoints and catalog names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MartLayout:
    """Locations of one deployment of the fire marts.

    ``raw_root`` holds ``wildfire/fires/<yyyy-MM-dd>/in/*.tsv``; everything the
    jobs write lives below ``curated_root``. Absolute paths are the source of
    truth; catalog names are registered over them for readers.
    """

    raw_root: str
    curated_root: str
    bronze_db: str = "fire_bronze"
    silver_db: str = "fire_mart_silver"
    gold_db: str = "fire_mart_gold"
    attribute_db: str = "fire_attributes_silver"
    generation: int = 0
    rollover: bool = False
    repair: bool = False

    def _t(self, *parts: str) -> str:
        return "/".join([self.curated_root.rstrip("/"), *parts])

    def _g(self, *parts: str) -> str:
        """A path that belongs to the generation; the first one has no folder of its own."""
        return self._t(*parts[:-1], *([f"generation-{self.generation}"] if self.generation else []), parts[-1])

    @property
    def generations_dir(self) -> str:
        return self._t("generations")

    @property
    def fires_dir(self) -> str:
        return f"{self.raw_root.rstrip('/')}/wildfire/fires"

    # bronze
    @property
    def bronze_path(self) -> str:
        return self._t("bronze", "fires", "data")

    @property
    def bronze_checkpoint(self) -> str:
        return self._t("bronze", "fires", "checkpoint")

    @property
    def withdrawn_path(self) -> str:
        """Raw files whose rows no longer count, as of this generation."""
        return self._g("bronze", "withdrawn_files", "data")

    @property
    def released_path(self) -> str:
        """Raw files that a gated run has released."""
        return self._t("bronze", "released_files", "data")

    # silver
    @property
    def silver_path(self) -> str:
        return self._g("silver", "fires", "data")

    @property
    def silver_checkpoint(self) -> str:
        return self._t("silver", "fires", "checkpoint")

    @property
    def silver_staging(self) -> str:
        return self._g("silver", "fires", "staging")

    @property
    def quarantine_path(self) -> str:
        return self._g("silver", "fires_quarantine", "data")

    # gold
    @property
    def gold_path(self) -> str:
        return self._g("gold", "arch_fireday", "data")

    @property
    def gold_checkpoint(self) -> str:
        return self._g("gold", "arch_fireday", "checkpoint")

    @property
    def gold_staging(self) -> str:
        return self._g("gold", "arch_fireday", "staging")

    # archive of current records
    @property
    def archive_path(self) -> str:
        return self._t("gold", "current_fireday", "data")

    @property
    def archive_checkpoint(self) -> str:
        return self._t("gold", "current_fireday", "checkpoint")

    @property
    def archive_staging(self) -> str:
        return self._t("gold", "current_fireday", "staging")

    # attribute mart
    @property
    def attributes_path(self) -> str:
        return self._t("attributes", "fires", "data")

    @property
    def attributes_checkpoint(self) -> str:
        return self._t("attributes", "fires", "checkpoint")

    @property
    def attributes_staging(self) -> str:
        return self._t("attributes", "fires", "staging")

    # attribute history
    @property
    def history_path(self) -> str:
        return self._t("attributes", "fire_history", "data")

    @property
    def history_checkpoint(self) -> str:
        return self._t("attributes", "fire_history", "checkpoint")

    @property
    def history_staging(self) -> str:
        return self._t("attributes", "fire_history", "staging")
