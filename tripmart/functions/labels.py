"""Text of the fare-band labels.

A label is the band name padded with spaces to 12 characters, a space, and
the dollar range, e.g. ``Tarifa Alta  ($5.05 - $16.82)``.  Bounds are
printed with two decimals rounded from the exact binary value of the double
(2.675 is stored as 2.67499..., so it prints 2.67).  Python's formatting does
exactly that; Spark's ``format_string`` rounds the shortest decimal form
instead, so labels are built from the few band bounds on the driver and
enter plans as literals.
"""

from __future__ import annotations

NAME_WIDTH = 12


def money(x: float) -> str:
    return f"${float(x):.2f}"


def band_label(name: str, low: float, high: float) -> str:
    return f"{name.ljust(NAME_WIDTH)} ({money(low)} - {money(high)})"
