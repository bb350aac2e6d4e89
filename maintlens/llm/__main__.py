"""CLI entry point for the corpus operators: ``python -m maintlens.llm --help``."""

from maintlens import cli
from maintlens.llm import queries

COMMANDS = (
    queries.document_quality,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_vectors,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.document_shards,
    queries.archived_pages,
)

if __name__ == "__main__":
    by_name = {command.__name__: command for command in COMMANDS}
    cli.main(
        parser=cli.build_parser(
            by_name, "maintlens.llm", "Preparing a corpus for language-model training."
        )
    )
