"""Groups of customers stored under several codes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from kasaflow.operators.duplicates import client_duplicates


def plain(name: str | None) -> str:
    return re.sub(r"\s+", " ", (name or "").translate(str.maketrans("Iİı", "iii")).lower()).strip()


def one_edit(a: str, b: str) -> bool:
    """At most one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_groups(clients: list[tuple]) -> dict[str, tuple]:
    group = {c: c for _, c, _ in clients}
    number = {c: int(c) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", c) else None for c in group}
    names = {c: plain(n) for _, c, n in clients}
    codes = list(group)
    for i, a in enumerate(codes):
        for b in codes[:i]:
            same = number[a] is not None and number[a] == number[b]
            if same or (names[a] and names[b] and one_edit(names[a], names[b])):
                old, new = group[a], group[b]
                group = {c: new if g == old else g for c, g in group.items()}
    members = {}
    for c, g in group.items():
        members.setdefault(g, []).append(c)
    return {c: (min(m, key=str.encode), len(m)) for m in members.values() if len(m) > 1 for c in m}


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    syllables = ["ay", "şe", "İl", "me", "ka", "rı", "to", "Yıl", "ğa", " "]
    clients = [(i, str(1000 + i), "".join(rng.choices(syllables, k=rng.randrange(3, 7)))) for i in range(1, 160)]
    # Made-up doubles: other spellings, one character off, swapped ones (two edits), and codes of one number.
    clients += [(200, "A1", "Mehmet  YILDIZ "), (201, "A2", "mehmet yıldız"), (202, "A3", "mehmet yıldiızz"),
                (203, "A4", "mehmet yıldzı"), (204, "007", "x1234"), (205, "7", "completely different"), (206, " 7 ", None),
                (207, "B1", ""), (208, "B2", " "), (209, "B3", None), (210, "B4", "q"), (211, "B5", "w"), (212, "B6", "qwe")]
    clients += [(300 + i, f"C{i}", "One Common Name") for i in range(60)]
    table = spark.createDataFrame(clients, "client_id bigint, client_code string, client_name string")
    got = {r.client_code: (r.group_code, r.group_size) for r in client_duplicates(table).collect()}
    assert got == plain_groups(clients) and got["C7"][1] == 60
    assert client_duplicates(table.limit(0)).count() == 0
