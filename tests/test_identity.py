"""Tests for partner identity resolution. All people and IDs are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest

from garimpo import schemas
from garimpo.graph.identity import with_person_ids
from garimpo.graph.slips import build_typo_keys
from garimpo.queries import ownership
from tests.support import partner, collect_rows, stage_totals, table

PLACEHOLDER_ID = "***00000000"


def count_pairs(labels) -> int:
    return sum(comb(size, 2) for size in Counter(labels).values())


def test_resolves_identities_for_each_match_basis(spark):
    people = {
        "ana": [
            ("***123456", "ANA MARIA DE SOUZA", "id_and_name"),
            ("***123456", " Ana  Maria d'Souza", "id_and_name"),
            ("***123456", "ANA M. SOUZA", "id_and_name"),
            ("***123456", "ANA SOUZA", "id_and_name"),
            ("***123456", "ANA MARIA SOUZA PRADO", "id_and_name"),
            (PLACEHOLDER_ID, "ANA MARIA SOUZA", "name_and_age"),
        ],
        "stranger with her mask": [("***123456", "RUI DIAS", "id_and_name")],
        "either of those two": [("***123456", None, "unresolved")],
        "joão": [
            ("***777001", "JOÃO LIMA", "id_and_name"),
            ("***777001", "Joao Lima", "id_and_name"),
        ],
        "his namesake": [
            ("***777002", "JOÃO LIMA", "id_and_name"),
            ("***777002", " ", "id_and_age"),
        ],
        "either joão": [(PLACEHOLDER_ID, "JOÃO LIMA", "unresolved")],
        "either joão again": [(PLACEHOLDER_ID, "JOÃO LIMA", "unresolved")],
        "foreigner": [
            (None, "KIM LEE", "name_and_age"),
            ("***", "Kim Lee", "name_and_age"),
        ],
        "nobody": [(None, None, "unresolved")],
    }
    mentions = {
        f"{person}/{i}": mention
        for person in people
        for i, mention in enumerate(people[person])
    }
    rows = [
        partner(root, partner_id, name, faixa_etaria="4")
        for root, (partner_id, name, _) in mentions.items()
    ]
    rows += [partner("older kim/0", None, "KIM LEE", faixa_etaria="8")]
    rows += [
        partner(f"holding/{i}", f"12345678000{i}00", name, tipo_socio="1")
        for i, name in enumerate(["ALFA", None])
    ]

    resolved = collect_rows(
        with_person_ids(table(spark, schemas.RAW_PARTNERS, rows)),
        "cnpj_basico",
        "person_id",
        "match_basis",
    )
    matches = {(root.split("/")[0], person_id) for root, person_id, _ in resolved}
    assert len(resolved) == len(rows)
    assert (
        len(matches)
        == len({person for person, _ in matches})
        == len({person_id for _, person_id in matches})
    )
    assert all(
        basis == mentions[root][2] for root, _, basis in resolved if root in mentions
    )


def test_pairwise_precision_and_recall_against_ground_truth(spark):
    rng = random.Random(0)
    words = [
        prefix + suffix
        for prefix in "BA CE LI MO NU RA SÃ TO".split()
        for suffix in "LA NO RES TI VO ÇU".split()
    ]
    rows, ground_truth = [], {}
    for person in range(400):
        masked_id = f"***{rng.randrange(1000, 1600)}"
        name = rng.sample(words, 3)
        age = str(rng.randrange(9))
        variants = [" ".join(name)] * 5 + [
            " DE ".join(name).title(),
            f"{name[0]} {name[1][0]}. {name[2]}",
            None,
        ]
        for _ in range(4):
            root = f"{len(rows):08}"
            ground_truth[root] = person
            rows.append(
                partner(
                    root,
                    rng.choice([masked_id] * 9 + [PLACEHOLDER_ID]),
                    rng.choice(variants),
                    faixa_etaria=age,
                )
            )

    person_ids = dict(
        collect_rows(
            with_person_ids(table(spark, schemas.RAW_PARTNERS, rows)),
            "cnpj_basico",
            "person_id",
        )
    )

    true_positives = count_pairs(
        (ground_truth[root], person_ids[root]) for root in ground_truth
    )
    assert true_positives / count_pairs(person_ids.values()) > 0.99
    assert true_positives / count_pairs(ground_truth.values()) > 0.9


def resolve_person_ids(spark, rows) -> dict[str, str]:
    return dict(
        collect_rows(
            with_person_ids(table(spark, schemas.RAW_PARTNERS, rows)),
            "cnpj_basico",
            "person_id",
        )
    )


def test_matches_name_variants_without_false_merges_under_skewed_id(spark):
    people = [
        [
            ("ANA MARIA SOUZA", "4"),
            ("ANA M. SOUZA", "4"),
            ("ANA MARIA SUOZA", None),
            ("ANA MARIA SOUSA", "4"),
        ],
        [("ANA SOUZA", "8")],
        [("JOAO SILVA SANTOS", "8")],
        [("MARIA SILVA SANTOS", "3")],
        [("MARIO SILVA SANTOS", "3")],
        [("JOSE CARLOS LIMA", "5")],
        [("JOSE CARLOS PEREIRA", "5")],
        [("JOSE CARLOS", "5")],
    ]
    rng = random.Random(1)
    people += [
        [("".join(rng.choices("BCDFGHJKLM", k=16)) + " SOUZA", "4")]
        for _ in range(10_000)
    ]
    rows = [
        partner(f"{person}/{i}", "***123456", name, faixa_etaria=age)
        for person, variants in enumerate(people)
        for i, (name, age) in enumerate(variants)
    ]
    rows += [
        partner(f"{name}/0", "00000000000000", name, tipo_socio="1")
        for name in ("ALFA LTDA", "BETA SA")
    ]
    matches = {
        (root.split("/")[0], person_id)
        for root, person_id in resolve_person_ids(spark, rows).items()
    }
    assert (
        len(matches) == len({person_id for _, person_id in matches}) == len(people) + 2
    )


def test_typo_matches_do_not_chain_transitively(spark):
    rng, rows = random.Random(3), []
    chains = [
        [f"PEDRO {word}" for word in "LIMA LINA LIRA LARA LUNA LANA".split()]
    ] * 30
    chains += [[f"{word} COSTA" for word in "MARCIO MARIO MARCO DARIO".split()]] * 30
    for chain_id, names in enumerate(chains):
        for position, name in enumerate(names):
            row = partner(
                f"{chain_id}/{position}",
                f"***12{chain_id}",
                name,
                faixa_etaria=rng.choice(["4", "4", None]),
            )
            rows += [row] * rng.choice([1, 1, 2, 5])
    person_ids = resolve_person_ids(spark, rows)
    assert all(
        person_ids[f"{chain_id}/0"] != person_ids[f"{chain_id}/{len(names) - 1}"]
        for chain_id, names in enumerate(chains)
    )


def test_typos_in_different_words_resolve_to_most_frequent_name(spark):
    names = ["HELENA ALVES PEREIRA"] * 3 + [
        "HELNA ALVES PEREIRA",
        "HELENA ALVEZ PEREIRA",
        "HELENA ALVES PERREIRA",
    ]
    person_ids = resolve_person_ids(
        spark, [partner(str(i), "***123456", name) for i, name in enumerate(names)]
    )
    assert len(set(person_ids.values())) == 1


@pytest.mark.parametrize("word_length", [6, 8000])
def test_long_name_uses_linear_space_and_still_matches(spark, word_length):
    rng = random.Random(4)
    name = " ".join(
        "".join(rng.choices("BCFGHJKLM", k=word_length))
        for _ in range(8000 // word_length)
    )
    typo_keys = build_typo_keys(
        table(spark, "mask string, text string, support long", [("***123456", name, 1)])
    )
    assert sum(len(repr(row)) for row in collect_rows(typo_keys)) < 100 * len(name)

    person_ids = resolve_person_ids(
        spark,
        [
            partner("a", "***123456", name),
            partner("b", "***123456", name[:100] + name[101:]),
        ],
    )
    assert person_ids["a"] == person_ids["b"]


def test_pairwise_precision_and_recall_with_common_names_and_colliding_ids(spark):
    rng = random.Random(2)
    given_names = "MARIA JOSE ANA JOAO ANTONIO FRANCISCO CARLOS PAULO PEDRO LUCAS LUIZ MARCOS JULIANA HELENA RAFAEL".split()
    surnames = "SILVA SANTOS OLIVEIRA SOUZA RODRIGUES FERREIRA ALVES PEREIRA LIMA GOMES COSTA RIBEIRO MARTINS".split()

    def sample_zipf(words: list[str]) -> str:
        return rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)])[0]

    rows, ground_truth = [], {}
    for person in range(600):
        first = sample_zipf(given_names)
        middle = sample_zipf(surnames)
        last = sample_zipf(surnames)
        variants = [f"{first} {middle} {last}"] * 3 + [
            f"{first} {middle[0]}. {last}",
            f"{first} {middle} {last[:-1]}",
        ]
        masked_id = f"***12{rng.randrange(20)}"
        age = str(rng.randrange(2, 9))
        for name in [variants[0], *rng.choices(variants, k=2)]:
            ground_truth[str(len(rows))] = person
            rows.append(partner(str(len(rows)), masked_id, name, faixa_etaria=age))
    person_ids = resolve_person_ids(spark, rows)

    true_positives = count_pairs(
        (ground_truth[root], person_ids[root]) for root in ground_truth
    )
    assert true_positives / count_pairs(person_ids.values()) > 0.95
    assert true_positives / count_pairs(ground_truth.values()) > 0.95


def test_filings_are_matched_to_registered_people(spark, sample_dir):
    filings = ownership.filing_identity_resolution(spark, sample_dir).collect()
    assert (
        len(filings)
        == spark.read.parquet(f"{sample_dir}/partner_filings.parquet").count()
    )
    assert 0.3 < sum(row.in_registry for row in filings) / len(filings) < 0.7

    # Registry IDs end in a digit. Filings with a different mask format refer to people who are not in the registry.
    registry_mask_matches = [
        row.in_registry for row in filings if (row.cpf_cnpj_socio or "")[-1:].isdigit()
    ]
    other_mask_matches = [
        row.in_registry
        for row in filings
        if re.search(r"[0-9]\*+$", row.cpf_cnpj_socio or "")
    ]
    assert sum(registry_mask_matches) > 0.88 * len(registry_mask_matches) and sum(
        other_mask_matches
    ) < 0.005 * len(other_mask_matches)


def test_identity_resolution_splits_group_linked_by_placeholder_id(spark, sample_dir):
    largest_unresolved_group = max(
        collect_rows(ownership.economic_groups(spark, sample_dir), "qtd_empresas_grupo")
    )
    groups = defaultdict(list)
    for root, group_root, size in collect_rows(
        ownership.economic_groups_resolved(spark, sample_dir)
    ):
        groups[group_root, size].append(root)
    assert all((min(members), len(members)) == key for key, members in groups.items())
    assert max(size for _, size in groups) < largest_unresolved_group[0]


def test_preserves_all_rows_and_assigns_person_ids(
    spark, awkward, awkward_dir, empty_dir
):
    resolved = ownership.partner_identity_resolution(spark, awkward_dir)
    assert (
        resolved.dropna(subset=["person_id", "match_basis"]).count()
        == awkward.table("socios_raw").count()
    )
    assert ownership.partner_identity_resolution(spark, empty_dir).isEmpty()


def test_dissimilar_names_do_not_shuffle_one_record_per_character(spark, as_if_large):
    rng = random.Random(5)
    names = [
        " ".join("".join(rng.choices("BCFGHJKLM", k=10)) for _ in range(4))
        for _ in range(2000)
    ]
    rows = [
        partner(str(i), f"***{123456 + i // 2}", name) for i, name in enumerate(names)
    ]
    with stage_totals(spark) as metrics:
        person_ids = resolve_person_ids(spark, rows)
    assert len(set(person_ids.values())) == len(names)
    assert metrics["shuffleWriteRecords"] < 20 * len(names)
