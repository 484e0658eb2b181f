"""Rename chains of a small made-up gazetteer, checked against a direct walk."""

from tabletalk.operators.aliases import place_alias_closure
from tabletalk.schemas import GAZETTEER_SCHEMA

ROWS = [
    ("A", "B", 1.0, 1.0), ("B", "C", 2.0, 2.0), ("C", "C", 3.0, 3.0),   # chain to a fixed point
    ("D", "E", 4.0, 4.0),                                                  # address not a query
    ("S", "S", 5.0, 5.0),                                                  # maps to itself
    ("X", "Y", 6.0, 6.0), ("Y", "X", 7.0, 7.0),                            # two names naming each other
    ("P", "Q", 8.0, 8.0), ("Q", "R", 9.0, 9.0), ("R", "Q", 10.0, 10.0),   # tail into a cycle
]


def walk(rows):
    own = {q: (a, lat, lon) for q, a, lat, lon in rows}
    out = set()
    for query in own:
        names = [query]
        while names[-1] in own and own[names[-1]][0] not in names:
            names.append(own[names[-1]][0])
        last = names[-1]
        after = own[last][0] if last in own else last
        place = own[last if last in own else names[-2]][1:]
        if after == last:
            out.add((query, last, len(names) - 1, False, *place))
        else:
            out.add((query, min(names[names.index(after):]), len(names), True, *place))
    return out


def test_stable_names_use_their_own_row(spark):
    found = {r.query: r for r in place_alias_closure(spark.createDataFrame(ROWS, GAZETTEER_SCHEMA)).collect()}
    assert (found["S"].steps, found["S"].geoLat) == (0, 5.0)
    assert (found["A"].canonical, found["A"].steps, found["A"].geoLat) == ("C", 2, 3.0)
    assert (found["D"].canonical, found["D"].steps, found["D"].geoLat) == ("E", 1, 4.0)
    assert (found["P"].canonical, found["P"].steps, found["P"].cyclic) == ("Q", 3, True)


def test_alias_closure_matches_direct_walk(spark):
    got = {tuple(r) for r in place_alias_closure(spark.createDataFrame(ROWS, GAZETTEER_SCHEMA)).collect()}
    assert got == walk(ROWS)


def test_alias_closure_on_stored_gazetteer(spark, data_dir):
    places = spark.read.parquet(f"{data_dir}/sf0.01/places.parquet")
    got = {tuple(r) for r in place_alias_closure(places).collect()}
    assert got == walk([tuple(r) for r in places.collect()])
