"""The variables that a dataset or a network works on, as one ordered list of channels."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from .columns import STATIC_VAR, WIND_VARS

# What the delivered cells and the static grid points hold.
CELL_VARIABLES = ("u10", "v10", "t2m")
POINT_VARIABLES = ("land_mask", "elevation_m")


@dataclass(frozen=True)
class Channels:
    """Names of the input, static and target variables, each in channel order.

    A frame's channels are the inputs and then the static fields. Unknown names, and names
    that occur twice in a list, are refused.
    """

    inputs: tuple[str, ...] = WIND_VARS
    static: tuple[str, ...] = (STATIC_VAR,)
    targets: tuple[str, ...] = WIND_VARS

    def __post_init__(self):
        for kind, known in (("inputs", CELL_VARIABLES), ("static", POINT_VARIABLES),
                            ("targets", CELL_VARIABLES)):
            names = tuple(getattr(self, kind))
            object.__setattr__(self, kind, names)
            if unknown := [n for n in names if n not in known]:
                raise ValueError(f"unknown {kind}: {', '.join(map(str, unknown))}; known are {', '.join(known)}")
            if len(set(names)) < len(names):
                raise ValueError(f"{kind} name a variable twice: {', '.join(names)}")
        if not self.inputs or not self.targets:
            raise ValueError("at least one input and one target variable are needed")

    @property
    def delivered(self) -> tuple[str, ...]:
        """Every cell variable that is needed on either side, once."""
        return tuple(v for v in CELL_VARIABLES if v in self.inputs or v in self.targets)

    @property
    def x(self) -> list[str]:
        """Columns of a frame's standardised channels."""
        return [f"{v}_std" for v in (*self.inputs, *self.static)]

    @property
    def y(self) -> list[str]:
        """Columns of a frame's targets."""
        return [f"{v}_target" for v in self.targets]

    @property
    def raw(self) -> list[str]:
        """Columns of the inputs in physical units."""
        return [f"{v}_in" for v in self.inputs]

    @property
    def predicted(self) -> list[str]:
        """Columns of a network's outputs."""
        return [f"{v}_pred" for v in self.targets]

    @classmethod
    def of(cls, inputs: Iterable[str], static: Iterable[str], targets: Iterable[str]) -> Channels:
        return cls(tuple(inputs), tuple(static), tuple(targets))


WIND = Channels()
