"""Row comparison shared by the tests."""

from __future__ import annotations


def canonical(rows):
    """Rows as sorted tuples; doubles rounded to 9 places, NULLs sorted apart from values."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def same_rows(df, duck_rows) -> bool:
    return canonical([tuple(r) for r in df.collect()]) == canonical(duck_rows)
