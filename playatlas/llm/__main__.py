"""Entry point for ``python -m playatlas.llm``, which exposes the corpus queries as CLI commands."""

from playatlas import llm
from playatlas.cli import build_parser, main
from playatlas.jobs import discover_jobs
from playatlas.llm import queries

if __name__ == "__main__":
    main(parser=build_parser(discover_jobs(queries), llm))
