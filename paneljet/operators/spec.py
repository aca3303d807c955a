"""Panel specification: which columns name the entity, the time and the row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    """An entity x time panel.

    ``entity`` columns partition the series; ``time`` columns order them and
    ``tiebreak`` columns make the order total when a key has several rows.
    Windows move by rows, so a true monthly lag needs a dense panel (see
    :func:`paneljet.operators.joins.calendar_spine`).
    """

    entity: tuple[str, ...] = ("province",)
    time: tuple[str, ...] = ("year", "month")
    tiebreak: tuple[str, ...] = ()

    @property
    def order(self) -> list:
        return [F.col(c).asc_nulls_last() for c in (*self.time, *self.tiebreak)]

    def window(self) -> WindowSpec:
        """Rows of one entity in time order."""
        return Window.partitionBy(*self.entity).orderBy(*self.order)

    def whole_series(self) -> WindowSpec:
        """All rows of one entity, unordered (for entity-level aggregates)."""
        return Window.partitionBy(*self.entity)

    @property
    def keys(self) -> list[str]:
        return [*self.entity, *self.time]


PROVINCE_MONTH = PanelSpec(("province",), ("year", "month"))
FACILITY_MONTH = PanelSpec(("facility_id",), ("year", "month"))
