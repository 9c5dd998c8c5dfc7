"""The hiring funnel against plain counts.  All applications are made up for the tests."""

import random

from tidemark.plans.hiring import funnel

SCHEMA = "cliente string, recrutador string, id_candidato string, contratado int"


def test_people_count_once_in_every_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["Ação", "ACAO", "b", None]), rng.choice(["x", "Y", None]), str(rng.randrange(12)), rng.choice([1, 0, None])) for _ in range(150)]
    names = {"Ação": "acao", "ACAO": "acao", "Y": "y", None: "vazio"}
    groups = {}
    for client, recruiter, person, label in rows:
        client, recruiter = names.get(client, client), names.get(recruiter, recruiter)
        for key in (("recruiter", client, recruiter), ("client", client, None), ("all", None, None)):
            groups.setdefault(key, []).append((person, label))
    want = {}
    for key, group in groups.items():
        hired, rejected = (sum(label == value for _, label in group) for value in (1, 0))
        people = len({person for person, _ in group})
        rate = hired / (hired + rejected) if hired + rejected else None
        want[key] = (len(group), people, hired, rejected, len(group) - hired - rejected, rate)
    got = funnel(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_no_applications_give_no_rows(spark):
    assert funnel(spark.createDataFrame([], SCHEMA)).count() == 0
