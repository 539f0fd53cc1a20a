"""Entry point for ``python -m clickloom.llm``, which runs the corpus jobs."""

from clickloom.cli import main
from clickloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
