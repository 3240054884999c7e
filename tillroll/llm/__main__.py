"""Run a corpus operator on a directory of corpus tables."""

import sys

from tillroll import cli
from tillroll.llm import queries

JOBS = (
    queries.document_fingerprints,
    queries.near_copy_components,
    queries.documents_without_repeats,
    queries.toxicity_scores,
    queries.pseudonymized_documents,
    queries.secret_report,
    queries.source_mix,
    queries.token_round_trip,
    queries.chat_training_windows,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    sys.exit(cli.main(parser=cli.build_parser("tillroll.llm", __doc__, JOBS)))
