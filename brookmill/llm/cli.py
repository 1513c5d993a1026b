"""Run one corpus operator from a Parquet dataset to a new one. An output folder that exists is never overwritten."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from brookmill.llm.curriculum import Curriculum
from brookmill.llm.exact_dedup import drop_exact_duplicates
from brookmill.llm.licenses import scan_licenses
from brookmill.llm.packing import Packing, assemble_sequences, pack_documents
from brookmill.llm.queries import TOXICITY_THRESHOLD
from brookmill.llm.sharding import shard_documents, write_shards
from brookmill.llm.simhash import SimHash, drop_near_duplicates
from brookmill.llm.token_counts import count_tokens
from brookmill.llm.top_k_search import search_top_k
from brookmill.llm.toxicity import train_toxicity_model
from brookmill.llm.url_filter import classify_urls
from brookmill.session import build_session


def search(vectors: DataFrame, args: Namespace) -> None:
    """Find the vectors of highest inner product for each query."""
    search_top_k(
        vectors.sparkSession.read.parquet(args.queries), vectors, args.k
    ).write.parquet(args.output)


def urls(pages: DataFrame, args: Namespace) -> None:
    """Add to each page the verdict on its URL."""
    classify_urls(pages, pages.sparkSession.read.parquet(args.rules)).write.parquet(
        args.output
    )


def licenses(docs: DataFrame, args: Namespace) -> None:
    """List the licences that each document states."""
    catalog = docs.sparkSession.read.parquet(args.catalog) if args.catalog else None
    scan_licenses(docs, catalog).write.parquet(args.output)


def tokens(docs: DataFrame, args: Namespace) -> None:
    """Add to each document its number of tokens."""
    count_tokens(docs, args.tokenizer).write.parquet(args.output)


def drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Learn from the labelled documents, and keep all that score below the threshold."""
    model = train_toxicity_model(docs, docs.sparkSession.read.parquet(args.labels))
    model.drop_toxic(docs, args.threshold).write.parquet(args.output)


def drop_copies(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each text."""
    drop_exact_duplicates(docs).write.parquet(args.output)


def drop_near_copies(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of close fingerprints."""
    drop_near_duplicates(
        docs, SimHash(args.shingle_words, args.max_distance)
    ).write.parquet(args.output)


def mix(docs: DataFrame, args: Namespace) -> None:
    """Draw documents by their sources' weight schedules, and write them in training order."""
    schedules = docs.sparkSession.read.parquet(args.schedules)
    curriculum = Curriculum(
        docs, schedules, budget=args.budget, max_epochs=args.max_epochs, seed=args.seed
    )
    curriculum.stream().write.parquet(args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write shards that each hold the mixture of sources."""
    write_shards(shard_documents(docs, args.shards, seed=args.seed), args.output)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Write training sequences of related documents, padded with the end token."""
    packing = Packing(args.end_id, args.window, seed=args.seed, phases=args.phases)
    pieces = pack_documents(docs, args.tokenizer, packing)
    assemble_sequences(pieces, args.window, pad_id=args.end_id).write.parquet(
        args.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m brookmill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        job: Callable[[DataFrame, Namespace], None], **defaults: float
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        options.add_argument("input", help="a Parquet dataset")
        options.add_argument("output", help="a folder that does not exist yet")
        for name, value in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            options.add_argument(
                flag, type=type(value), default=value, help=f"default {value}"
            )
        return options

    tokenizer = {"required": True, "help": "a JSON file of the tokenizers library"}
    command(search, k=20).add_argument(
        "--queries", required=True, help="a dataset of vec_id and embedding"
    )
    command(urls).add_argument(
        "--rules", required=True, help="a dataset of host, path and verdict"
    )
    command(licenses).add_argument(
        "--catalog", help="a dataset of license, category and text"
    )
    command(tokens).add_argument("--tokenizer", **tokenizer)
    toxic = command(drop_toxic, threshold=TOXICITY_THRESHOLD)
    toxic.add_argument("--labels", required=True, help="a dataset of doc_id and toxic")
    command(drop_copies)
    command(
        drop_near_copies,
        shingle_words=SimHash.shingle_words,
        max_distance=SimHash.max_distance,
    )
    mixing = command(mix, budget=1.0, max_epochs=4, seed=0)
    mixing.add_argument(
        "--schedules", required=True, help="a dataset of source and weights"
    )
    command(shard, seed=0).add_argument("--shards", type=int, required=True)
    packing = command(pack, window=Packing.window, phases=Packing.phases, seed=0)
    packing.add_argument("--tokenizer", **tokenizer)
    packing.add_argument(
        "--end-id", type=int, required=True, help="the token that follows each document"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(build_session().read.parquet(args.input), args)
