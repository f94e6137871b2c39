"""Test that each CLI command passes its options to the corresponding operator."""

import pytest

from adtally.llm import cli
from tests.llm.support import documents, pages, prose, get_tokenizer_path


@pytest.fixture
def corpus(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI command, expanding @ to the temp directory, and collects its output rows."""
    # This is a dummy credential for testing.
    documents(spark, [prose(1, 60), prose(1, 60), "token=made-up-1"]).write.parquet(
        f"{tmp_path}/docs"
    )
    pages_df = pages(spark, [("http://a.example/x", "<p>Text")])
    pages_df.selectExpr("*", "false AS blocked").write.parquet(f"{tmp_path}/pages")
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run(command):
        cli.main(argv := command.replace("@", f"{tmp_path}/").split())
        return sorted(spark.read.parquet(argv[2]).collect())

    return run


def test_options_are_passed_to_operators(corpus):
    assert [row.kept for row in corpus("substrings @docs @kept --window-bytes 20")][
        1:
    ] == [b"", b"token=made-up-1"]
    assert corpus("secrets @docs @masked --mask")[2].text == "token=[SECRET]"
    assert (
        corpus(
            "urls @pages @verdicts --labels @pages --allow example --block a.example/x"
        )[0].verdict
        == "block"
    )
    (sequence,) = corpus(
        f"pack @docs @sequences --tokenizer-file {get_tokenizer_path()} --by-word --end-id 7"
    )
    assert sorted(sequence.doc_ids) == [0, 1, 2] and sequence.ids.endswith(b"\7\0\0\0")


def test_warc_commands_chain_through_manifests(corpus):
    corpus("warc-write @pages @written --folder @whole")
    corpus("warc-normalise @written @normalised --folder @seekable")
    assert [row.payload for row in corpus("warc-read @normalised @records")] == [
        b"<p>Text"
    ]
