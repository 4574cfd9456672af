"""Edge-case rows and reference implementations for the corpus tests. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from almoner import cross_checks
from almoner.llm.tables import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]

CONFLICTING_COLUMN_NAMES = """id key row first version digest node size copies rate target score label words tokens
    signatures lang_pred languages slot shard token_ids n_tokens payload date _salt a.b""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate text that mixes random pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = ["ba", "ren", "ti", "sho", "mul", "ke", "dor"]
    stop_words = ["the", "a", "is", "of"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


LONG_TEXT = prose(0, 300_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, " \t\r\n", "en", "a", 4),
    (4, "12 345 !?", "en", "", 9),
    (5, "word", "en", "b", 4),
    (6, prose(6, 60), "en", "a", 1),
    (6, prose(6, 60), "en", "a", 1),
    (7, prose(6, 60), None, None, None),
    (None, prose(8, 60), "en", "b", 1),
    (None, None, None, None, None),
    (9, LONG_TEXT, "en", "c", len(LONG_TEXT)),
    (-(2**63), prose(10, 40) + " \x00 💧", "en", "c", 1),
]


def read_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def run_duckdb_query(relation: str, data_dir: Path) -> list[dict]:
    """Run a job's reference SQL in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (data_dir / f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(cross_checks.build_query(relation))).to_pylist()


def brute_force_components(ids: list, has_edge) -> list[tuple]:
    """Return each row's component (lowest reachable ID) and degree, testing all pairs for edges."""
    nodes = [row for row, row_id in enumerate(ids) if row_id is not None]
    neighbours = {a: [b for b in nodes if a != b and has_edge(a, b)] for a in nodes}
    component_ids = {}
    for start in sorted(nodes, key=ids.__getitem__):
        stack = [start]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = ids[start]
                stack += neighbours[row]
    return [
        (component_ids.get(row), len(neighbours.get(row, [])))
        for row in range(len(ids))
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicate clusters and chains, texts with a shared prefix, and unrelated texts."""
    rng = random.Random(seed)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], [f"x{rng.randrange(9)}"]]
            )
        return " ".join(words)

    texts = [apply_random_edits(prose(1, 120), rng.randrange(5)) for _ in range(80)]
    texts += [
        apply_random_edits(prose(20 + n, 20 + 7 * n), n_edits)
        for n in range(20)
        for n_edits in range(3)
    ]
    texts += [f"{prose(2, 60)} {prose(100 + n, n % 14)}" for n in range(40)]
    texts.append(prose(3, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2))
    rng.shuffle(texts)
    return texts
