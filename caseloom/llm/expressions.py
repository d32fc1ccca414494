"""Building blocks for operators that are written as SQL expressions."""

WHITESPACE = r"\x20\x09-\x0D"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is computed once.

    A plain column would not do: the optimizer may inline it into a lambda, which recomputes it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Each element combined with all before it. ``combine`` is an associative expression with two ``{}`` in it.

    The reach doubles in every pass, so an array of n elements costs n log n steps and not n squared.
    """
    combined = combine.format("cell", "partial[place - shiftleft(1, pass)]")
    one_pass = f"transform(partial, (cell, place) -> IF(place < shiftleft(1, pass), cell, {combined}))"
    passes = "sequence(0, int(log2(greatest(size(cells), 1))))"
    return let(
        "cells", values, f"aggregate({passes}, cells, (partial, pass) -> {one_pass})"
    )
