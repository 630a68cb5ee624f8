from itertools import count

import pyarrow.parquet as pq
import pytest

from starfit.llm.cli import main
from starfit.llm.shards import TokenShards
from starfit.llm.store import load_model
from starfit.sources.versions import VersionedFolder
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import create_arrow_table, collect_sorted


def test_pipeline_commands_run_end_to_end(spark, tmp_path):
    rows = [
        (1, "kami\ntoru\nnase\nhoyu", "ka", "web"),
        (2, "kami\ntoru\nnase\nmito ruka", "ka", "web"),
        (3, "руска ниче", "ру", "web"),
        (4, "yuna seho", "ka", "spam"),
    ]
    names = "documents.parquet", "model", "scored", "cut", "mixed", "shards"
    input_path, model_path, scored_path, deduped_path, mixed_path, shards_path = (
        str(tmp_path / name) for name in names
    )
    pq.write_table(
        create_arrow_table(rows, f"{DOCS_SCHEMA}, lang STRING, source STRING"),
        input_path,
    )
    main(["train", "language", str(tmp_path), model_path])
    main(["score", model_path, input_path, scored_path, "--keep", "lang_pred = 'ka'"])
    main(["dedup", "lines", scored_path, deduped_path])
    main(["mix", '{"web": 1}', deduped_path, mixed_path, "--share", "1.5"])
    main(["shards", mixed_path, shards_path, "--end", "7"])
    texts = collect_sorted(spark.read.parquet(mixed_path).select("doc_id", "text"))
    assert texts == [rows[0][:2]] * 2 + [(2, "mito ruka")] * 2
    shard_rows = TokenShards.open(spark, shards_path).documents().collect()
    assert (
        sorted((row.doc_id, row.token_ids[-1]) for row in shard_rows)
        == [(1, 7)] * 2 + [(2, 7)] * 2
    )


def test_load_model_rejects_non_model_artifact(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).publish({"rows": spark.range(1)})
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, str(tmp_path))


def test_text_search_vector_search_and_trie_commands(spark, tmp_path):
    # A single synthetic table serves as documents, items, vectors and conversation turns.
    id_fields = ", ".join(
        f"{prefix}_id BIGINT" for prefix in ("doc", "item", "vec", "conv")
    )
    schema = f"{id_fields}, turn INT, role STRING, text STRING, embedding ARRAY<FLOAT>"
    rows = [
        (*[n] * 4, 0, "user", text, [n])
        for n, text in enumerate(["ka mi", "ka mi", "to"], 1)
    ]
    input_path = str(tmp_path / "rows.parquet")
    index_path = str(tmp_path / "index")
    pq.write_table(create_arrow_table(rows, schema), input_path)
    forest_path = str(tmp_path / "forest")
    run_ids = count()

    def run_command(command, *args):
        output_path = str(tmp_path / f"result-{next(run_ids)}")
        main([command, *args, output_path])
        return spark.read.parquet(output_path)

    main(["index", input_path, index_path, "--log", input_path])
    hits_df = run_command("search", "--top", "1", index_path, input_path).select(
        "item_id", "doc_id"
    )
    assert collect_sorted(hits_df) == [(1, 1), (2, 1), (3, 3)]
    neighbours_df = run_command("neighbours", "--top", "1", input_path, input_path)
    assert collect_sorted(neighbours_df) == [(1, 1, 3, 3), (2, 1, 3, 6), (3, 1, 2, 6)]
    main(["forest", input_path, forest_path])
    assert collect_sorted(
        run_command("neighbours", "--top", "1", forest_path, input_path)
    ) == collect_sorted(neighbours_df)
    with pytest.raises(ValueError, match="no index of vectors"):
        run_command("neighbours", index_path, input_path)
    nodes_df = run_command("trie", input_path).select("text", "saved_tokens")
    assert collect_sorted(nodes_df) == [(None, 2), ("ka mi", 2), ("to", 0)]
