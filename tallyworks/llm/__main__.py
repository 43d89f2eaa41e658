"""Run a corpus operator on the documents in a source directory: ``python -m tallyworks.llm <query> <source>``."""

from tallyworks import cli
from tallyworks.llm import queries

if __name__ == "__main__":
    cli.run(cli.build_job_parser("tallyworks.llm", cli.get_public_functions(queries)))
