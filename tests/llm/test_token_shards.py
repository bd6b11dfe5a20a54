import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from playatlas.llm.bpe import DEFAULT_TOKENIZER_FILE, load_vocabulary
from playatlas.llm.feistel import FeistelPermutation
from playatlas.llm.shard_files import ShardReader
from playatlas.llm.token_shards import write_token_shards
from playatlas.sources.tables import Table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, numbered, generate_prose

END = 50_256
SEQUENCE_LENGTH = 64
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_prose(random.Random(n), n)) for n in range(90)),
]
ROWS = [(None, "no id"), *sorted([(1, "twice"), (1, "twice"), *numbered(TEXTS)])]


def write(documents_df, folder, **kwargs):
    return write_token_shards(
        documents_df,
        load_vocabulary(),
        str(folder),
        SEQUENCE_LENGTH,
        sequences_per_shard=25,
        **kwargs,
    )


def read_shard_bytes(folder):
    return {path.name: path.read_bytes() for path in folder.glob("shard-*.bin")}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "with space"
    return folder, write(make_corpus_df(spark, ROWS[::-1]), folder).collect()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-3)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(np.arange(5000)) for key in (1, 2)
    )
    assert abs(np.corrcoef(slots_a[:-1], slots_a[1:])[0, 1]) < 0.05
    assert abs(np.corrcoef(slots_a, slots_b)[0, 1]) < 0.05
    assert slots_a.mean() == pytest.approx(10**13 / 2, rel=0.03)


def test_inverting_permutation_restores_all_documents_in_order(written):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    expected_tokens = [
        token
        for _, text in ROWS
        for token in [*reference_tokenizer.encode(text or "").ids, END]
    ]
    reader = ShardReader(str(written[0]))
    by_slot = np.stack(list(reader.sequences()))
    restored = by_slot[reader.layout.permutation.forward(np.arange(len(by_slot)))]
    assert restored.ravel().tolist() == expected_tokens + [END] * (
        -len(expected_tokens) % SEQUENCE_LENGTH
    )
    assert not np.array_equal(restored, by_slot)


def test_index_records_byte_offset_of_each_sequence(written):
    folder, index = written
    shard_bytes = read_shard_bytes(folder)
    layout = ShardReader(str(folder)).layout
    assert sorted(row.slot for row in index) == list(range(layout.n_sequences))
    assert {len(shard_bytes[name]) for name in sorted(shard_bytes)[:-1]} == {
        25 * 2 * SEQUENCE_LENGTH
    }
    for row in index:
        assert (
            zlib.crc32(
                shard_bytes[row.file_name][row.byte_offset :][: 2 * SEQUENCE_LENGTH]
            )
            == row.crc32
        )
        assert layout.permutation.forward([row.sequence_no]) == [row.slot]


@pytest.mark.parametrize("start", [1, 25, 77, 10**6])
def test_reader_resumes_from_any_slot(written, start):
    reader = ShardReader(str(written[0]))
    assert np.array_equal(
        list(reader.sequences(start)), list(reader.sequences())[start:]
    )


def test_resumed_run_writes_identical_shards_with_different_partitioning(
    spark, written, tmp_path, monkeypatch, configure
):
    original_append = Table.append

    def append_then_interrupt(table, df, **kwargs):
        original_append(table, df, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", append_then_interrupt)
        write(make_corpus_df(spark, ROWS), tmp_path)
    assert 0 < len(read_shard_bytes(tmp_path)) < len(read_shard_bytes(written[0]))
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    assert sorted(write(make_corpus_df(spark, ROWS, 5), tmp_path).collect()) == sorted(
        written[1]
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_rejects_directory_with_shards_from_different_input(spark, written):
    with pytest.raises(FileExistsError):
        write(make_corpus_df(spark, [(None, "an id"), *ROWS[1:]]), written[0])


def test_commits_multiple_batches_when_cores_outnumber_shards(
    spark, written, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    write(make_corpus_df(spark, ROWS), tmp_path)
    assert Table(spark, str(tmp_path), "index").current().number > 2
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
