"""The fuzzy scorer against a plain dynamic-programming definition."""

import pyarrow as pa
from hypothesis import  strategies as st

from sheetwise.functions import lexmatch

ALPHABET = st.text(alphabet="abcde XY-", max_size=14)


def dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


names = st.text(alphabet="abcdeé XY-", min_size=0, max_size=12)
lexicons = st.lists(names, min_size=1, max_size=6).map(lambda vs: [(v, i + 1) for i, v in enumerate(vs)])


def test_texts_become_python_objects_a_slice_at_a_time():
    alive = most = 0

    class Seen(str):
        def __del__(self):
            nonlocal alive
            alive -= 1

    class Texts:  # stands for an Arrow array and counts the strings that exist at once
        def __init__(self, rows):
            self.rows = rows

        def __len__(self):
            return len(self.rows)

        def slice(self, at, length):
            return Texts(self.rows[at:at + length])

        def to_pylist(self):
            nonlocal alive, most
            out = [Seen(row) for row in self.rows]
            alive += len(out)
            most = max(most, alive)
            return out

    rows = range(10_000)
    assert lexmatch.apply_sliced(lambda text: text + "!", Texts(rows), pa.string()).to_pylist() == [f"{row}!" for row in rows]
    assert most <= 2 * lexmatch.SLICE_ROWS
    assert lexmatch.apply_sliced(str, pa.array([], pa.string()), pa.string()).to_pylist() == []
