"""Tests for deduplicating person records without merging distinct people who share a name.

All people in this module are synthetic.
"""

import random
from collections import Counter, defaultdict

import pytest

from reelbook.operators.skew import HOT_KEY_SETTING
from reelbook.quality.jobs import resolve_duplicate_people
from tests.support import items, read_rows, settings, collect_tuples, write_tables

LONG_NAME = "Ollo " * 300

# Id, name, year of birth, year of death, professions, known-for titles.
PEOPLE = [
    ("case1", "Mirel Ostavan", 1950, None, None, "k1,k2"),
    ("case2", " MIREL  OSTAVAN", None, None, None, "k2"),
    ("case3", "Mirel Ostvan", 1950, 2001, None, "k1"),
    ("swap1", "Tovin Quarrel", None, None, None, "k3"),
    ("swap2", "Tovin Qaurrel", None, None, None, "k3"),
    ("long1", LONG_NAME + "Brant", None, None, None, "k4"),
    ("long2", LONG_NAME + "Brent", None, None, None, "k4"),
    ("long3", LONG_NAME + "Skule", None, None, None, "k4"),
    ("team1", "Хезхон Соуле", None, None, None, None),
    ("team2", "Хезхон Скоуле", None, None, None, None),
    ("namesake1", "Dara Fenwick", 1960, None, None, "k5"),
    ("namesake2", "Dara Fenwick", 1960, None, None, "k6"),
    ("parent", "Ansel Droyt", 1930, None, None, "k7"),
    ("parent_again", "Ansel Droyt", 1930, None, None, "k7"),
    ("child", "Ansel Droyt", 1958, None, None, "k7"),
    ("either", "Ansel Droyt", None, None, None, "k7"),
    ("twin1", "Jon Halloway", 1970, None, None, "shared"),
    ("twin2", "Jan Halloway", 1970, None, None, "shared"),
    ("early", "Pell Marrow", None, None, None, "k8"),
    ("unborn", "Pell Marrow", 1980, None, None, "k8"),
    ("short1", "Al Wu", None, None, None, "k9"),
    ("short2", "Al Xu", None, None, None, "k9"),
    ("short3", "Bo Li", None, None, None, "k11,k12,k13"),
    ("short4", "Bo Lu", None, None, None, "k11,k12"),
    ("guest1", "Ilse Varnok", None, None, None, None),
    ("guest2", "Ilse Varnk", None, None, None, None),
    ("kanji1", "山田太郎", None, None, None, None),
    ("kanji2", "山田太朗", None, None, None, None),
    ("nameless1", None, 1940, None, None, "k10"),
    ("nameless2", None, 1940, None, None, "k10"),
    ("extra1", "Orla Penhale", None, None, None, "blockbuster"),
    ("extra2", "Orla Penhale", None, None, None, "blockbuster"),
    # Filler records make the other titles rare and "blockbuster" too common to be match evidence.
    *(
        (f"nm{n}", f"P{n}", None, None, None, "blockbuster" if n % 2 else None)
        for n in range(200)
    ),
]
CREW = [
    ("t1", "case2", None),
    ("t2", "case2", "case2"),
    ("t3", None, "case3"),
    ("t4", "team1", "colleague"),
    ("t5", "team2", "colleague"),
    ("t6", "guest1", "w1,w2,w3"),
    ("t7", "guest2", "a_guest,w1,w2,w3,z_guest"),
    ("t8", "kanji1", "w4,w5,w6"),
    ("t9", "kanji2", "w4,w5,w6"),
    ("shared", "twin1,twin2", None),
    ("silent", "early", None),
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("people"),
        name_basics=PEOPLE,
        title_crew=CREW,
        title_basics=[{"tconst": "silent", "start_year": 1925}],
    )
    return {
        row.nconst: row for row in resolve_duplicate_people(spark, data_dir).collect()
    }


def test_merges_only_duplicate_records(resolved):
    ids_by_person = defaultdict(list)
    for nconst, row in sorted(resolved.items()):
        ids_by_person[row.person_id].append(nconst)
    assert sorted(ids for ids in ids_by_person.values() if len(ids) > 1) == [
        ["case1", "case2", "case3"],
        ["guest1", "guest2"],
        ["kanji1", "kanji2"],
        ["long1", "long2"],
        ["parent", "parent_again"],
        ["short3", "short4"],
        ["swap1", "swap2"],
        ["team1", "team2"],
    ]


def test_most_credited_record_is_canonical_and_credits_are_combined(resolved):
    assert tuple(resolved["case3"]) == ("case3", "case2", " MIREL  OSTAVAN", 3, 1, 3)
    assert tuple(resolved["twin1"]) == ("twin1", "twin1", "Jon Halloway", 1, 1, 1)


def test_maps_every_id_once_without_double_counting_titles(spark, data_dir):
    actual = collect_tuples(resolve_duplicate_people(spark, data_dir))
    source_ids = [row["nconst"] for row in read_rows(data_dir, "name_basics")]
    assert sorted(row[0] for row in actual) == sorted(source_ids)
    canonical_ids = {row[0]: row[1] for row in actual}
    id_counts = Counter(canonical_ids.values())
    title_counts = Counter()
    for crew in read_rows(data_dir, "title_crew"):
        title_counts.update(
            {
                canonical_ids.get(nconst)
                for nconst in items(crew["directors"], crew["writers"])
            }
        )
    for _, person_id, _, merged_ids, _, person_titles in actual:
        assert canonical_ids[person_id] == person_id
        assert (merged_ids, person_titles) == (
            id_counts[person_id],
            title_counts[person_id],
        )


def test_merges_injected_misspellings_but_not_distinct_people_with_same_name(
    spark, typical_dir, tmp_path
):
    rng = random.Random(3)
    people = read_rows(typical_dir, "name_basics")
    people_with_long_names = [
        person for person in people if len(person["primary_name"] or "") > 9
    ]
    candidates = [
        person for person in people_with_long_names if items(person["known_for_titles"])
    ]
    originals = rng.sample(candidates, 200)
    for person in originals:
        name, typo_pos = person["primary_name"], rng.randrange(8)
        misspelt_name = (
            name[:typo_pos]
            + rng.choice(["", "x", name[typo_pos] * 2])
            + name[typo_pos + 1 :]
        )
        people.append(
            {
                **person,
                "nconst": f"{person['nconst']}-again",
                "primary_name": misspelt_name,
            }
        )
        other_person = rng.choice(candidates)
        people.append(
            {
                **other_person,
                "nconst": f"{person['nconst']}-other",
                "primary_name": name,
            }
        )
    unchanged_tables = {
        name: read_rows(typical_dir, name) for name in ("title_basics", "title_crew")
    }
    data_dir = write_tables(tmp_path, name_basics=people, **unchanged_tables)

    canonical_ids = {
        row[0]: row[1]
        for row in collect_tuples(resolve_duplicate_people(spark, data_dir))
    }
    original_ids = [person["nconst"] for person in originals]
    assert (
        sum(
            canonical_ids[nconst] == canonical_ids[f"{nconst}-again"]
            for nconst in original_ids
        )
        >= 196
    )
    assert (
        sum(
            canonical_ids[nconst] == canonical_ids[f"{nconst}-other"]
            for nconst in original_ids
        )
        <= 2
    )


def test_merges_injected_duplicates_sharing_only_collaborators(
    spark, typical_dir, tmp_path
):
    people, crew = (
        read_rows(typical_dir, name) for name in ("name_basics", "title_crew")
    )
    names = {person["nconst"]: person["primary_name"] for person in people}
    crew_lists = [items(row["directors"], row["writers"]) for row in crew]
    collaborators = {
        ids[0]: ids[1:]
        for ids in crew_lists
        if 3 <= len(ids) <= 6 and names.get(ids[0])
    }
    original_ids = random.Random(4).sample(sorted(collaborators), 100)
    for nconst in original_ids:
        people.append(
            {"nconst": f"{nconst}-again", "primary_name": names[nconst] + "x"}
        )
        writers = ",".join([f"guest-of-{nconst}", *collaborators[nconst]])
        crew.append(
            {
                "tconst": f"by-{nconst}",
                "directors": f"{nconst}-again",
                "writers": writers,
            }
        )
    data_dir = write_tables(
        tmp_path, name_basics=people, title_crew=crew, title_basics=[]
    )
    canonical_ids = {
        row[0]: row[1]
        for row in collect_tuples(resolve_duplicate_people(spark, data_dir))
    }
    assert (
        sum(
            canonical_ids[source_id] == canonical_ids[f"{source_id}-again"]
            for source_id in original_ids
        )
        >= 90
    )


@pytest.mark.parametrize("hot_key_rows", ["10000", "7"])
def test_evidence_for_same_name_non_duplicates_is_not_stored_per_variant(
    spark, tmp_path, written, hot_key_rows
):
    people = [(f"copy{n}", "Orla Penhale", None, None, None, "k1,k2") for n in range(9)]
    for n in range(50):
        titles = ",".join(f"t{n}-{i}" for i in range(10))
        people.append((f"namesake{n}", "Orla Penhale", None, None, None, titles))
        people.append((f"nameless{n}", None, None, None, None, titles))
    data_dir = write_tables(
        tmp_path, name_basics=people, title_crew=[], title_basics=[]
    )
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        actual = collect_tuples(resolve_duplicate_people(spark, data_dir))
    assert {row[:2] for row in actual if row[3] > 1} == {
        (f"copy{n}", "copy0") for n in range(9)
    }
    blocking_tables = [
        table for table in written if {"spelling", "clue"} <= set(table.column_names)
    ]
    assert max(map(len, blocking_tables)) == 9 * 3
