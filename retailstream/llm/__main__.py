"""Apply a corpus operator to a whole table."""

from collections.abc import Sequence

from retailstream import cli
from retailstream.catalog import get_module_entry_points
from retailstream.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        cli.build_parser(get_module_entry_points(queries), "retailstream.llm", __doc__),
    )


if __name__ == "__main__":
    main()
