"""Command-line interface: run ``python -m linemine <command>`` or ``spark-submit __main__.py``."""

import argparse
import inspect
import logging
import shlex
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import schemas, storage
from linemine.functions.markup import DEFAULT_MARKER
from linemine.functions.paths import GENERATIONS, is_ocr_file
from linemine.operators.dataset import DEFAULT_WEIGHTS
from linemine.operators.evaluation import estimate_retraining_gain
from linemine.operators.grams import Collation
from linemine.operators.losses import frequent_gram_losses
from linemine.operators.near_lines import LineSearch
from linemine.operators.passages import parallel_passages
from linemine.operators.selection import DEFAULT_FILTER
from linemine.operators.variants import scribal_variants
from linemine.plans import align, books, export, ingest, labels, mining
from linemine.plans.bootstrap import CommandOcrEngine, bootstrap
from linemine.queries import collation as collation_queries
from linemine.queries import export as export_queries
from linemine.queries import ingest as ingest_queries
from linemine.queries import reports, scoring, streams
from linemine.session import get_session
from linemine.sinks.tables import write_table
from linemine.sources import tables
from linemine.sources.editions import read_records
from linemine.sources.files import read_files, read_named_files
from linemine.sources.images import read_image_sizes
from linemine.streaming import jobs

QUERIES = {
    name: function
    for module in (
        ingest_queries,
        collation_queries,
        scoring,
        export_queries,
        reports,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "ingest": (jobs.ingest_documents, schemas.FILE_SCHEMA),
    "progress": (jobs.track_progress, schemas.FILE_SCHEMA),
    "score": (jobs.append_good_lines, schemas.ALIGNMENT_SCHEMA),
    "labels": (jobs.keep_best_labels, schemas.LINE_SCHEMA),
}

Argument = tuple[tuple[str, ...], dict]
Handler = Callable[[SparkSession, Namespace], object]

_COMMANDS: list[tuple[str, Sequence[Argument], Handler]] = []


def _arg(*names: str, **kwargs) -> Argument:
    return names, kwargs


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((name, arguments, handler))
        return handler

    return register


INPUT_ARG = _arg("input", help="input path")
LINES_ARG = _arg(
    "input", nargs="+", help="folders or globs of scored lines; several are pooled"
)
OUTPUT_ARG = _arg("output", help="output path")
OCR_ARG = _arg("ocr", help="folder with one subfolder of ALTO files per generation")
IMAGES_ARG = _arg("images", help="folder of scans")
BATCH_ARG = _arg("batch", help="name of this delivery")
WORK_DIR_ARG = _arg(
    "--work-dir", default=".", help="folder to which ids and image names are relative"
)
MARKER_ARG = _arg(
    "--marker", default=DEFAULT_MARKER, help="what follows the #s that open an edition"
)
FORMAT_ARG = _arg(
    "--format", choices=["parquet", "json"], default="parquet", help="table format"
)
DOCUMENTS_ARG = _arg("documents", help="ingested OCR documents")
EDITIONS_ARG = _arg("editions", help="clean editions")
TRANSCRIPTIONS_ARG = _arg(
    "transcriptions", help="typed lines, with img, lineID and text"
)
GENERATIONS_ARG = _arg(
    "--generations", nargs="+", default=GENERATIONS, help="the OCR passes, in order"
)
SCAN_ARGS = (
    GENERATIONS_ARG,
    _arg("--suffixes", nargs="+", default=(".png",), help="suffixes of the scans"),
)
PER_EDIT_ARG = _arg(
    "--per-edit", type=int, default=LineSearch.per_edit, help="characters per edit"
)
COLLATION_ARGS = (
    _arg(
        "--gram-length",
        type=int,
        default=Collation.gram_length,
        help="letters in a gram",
    ),
    _arg(
        "--min-shared",
        type=int,
        default=Collation.min_shared,
        help="least grams in a passage",
    ),
    _arg(
        "--max-docs",
        type=int,
        default=Collation.max_docs,
        help="most documents with one gram",
    ),
    _arg(
        "--link", type=int, default=Collation.link, help="widest gap within a passage"
    ),
    _arg(
        "--word-grams", action="store_true", help="use only the grams that start a word"
    ),
    _arg(
        "--whole-lines",
        type=int,
        help="seek lines of this length whole, too; 0 seeks none",
    ),
    PER_EDIT_ARG,
)
FIELDS_ARG = _arg(
    "--fields", nargs="+", default=(), help="pass-through fields, as 'name [type]'"
)
SCORING_ARGS = (
    _arg(
        "--min-line",
        type=int,
        default=align.Scoring.min_line,
        help="least length of a line",
    ),
    _arg("--fix-case", action="store_true", help="take the page's capitalization"),
    _arg("--fix-longs", action="store_true", help="restore the long s"),
    _arg(
        "--witness", choices=["first", "closest"], help="which witness gives the label"
    ),
    FIELDS_ARG,
)
FILTER_ARG = _arg(
    "-f", "--filter", default=DEFAULT_FILTER, help="SQL condition on scored lines"
)
SELECTION_ARGS = (
    FILTER_ARG,
    _arg("-n", "--lines", type=int, help="most lines per book; 0 takes all"),
)
BY_GENERATION_ARG = _arg(
    "--by-generation", action="store_true", help="one subfolder per generation"
)
BASE_ARG = _arg("-b", "--base", default="", help="text put before each image name")
SCALING_ARGS = (
    _arg(
        "-s",
        "--scale",
        action="store_true",
        help="shrink coordinates to the stored scans",
    ),
    _arg("--images", default="images", help="the scans, for --scale"),
    WORK_DIR_ARG,
)
SPLIT_ARGS = (
    _arg(
        "--weights",
        nargs=3,
        type=float,
        default=DEFAULT_WEIGHTS,
        help="train, validation, test",
    ),
    _arg("--seed", type=int, default=0, help="seed of the split"),
)
MINING_ARGS = (
    OCR_ARG,
    _arg("editions", help="folder of marked-up editions, or JSON Lines named *.json"),
    *(
        OUTPUT_ARG,
        WORK_DIR_ARG,
        MARKER_ARG,
        *COLLATION_ARGS,
        *SCORING_ARGS,
        *SELECTION_ARGS,
        BASE_ARG,
        *SPLIT_ARGS,
    ),
    _arg(
        "--by-content",
        action="store_true",
        help="read all files to tell which have changed",
    ),
)


def _build_collation_config(
    args: Namespace, defaults: Collation = Collation()
) -> Collation:
    min_length = args.whole_lines
    if min_length is None and defaults.whole_lines:
        min_length = defaults.whole_lines.min_length
    line_search = LineSearch(min_length, args.per_edit) if min_length else None
    limits = (args.gram_length, args.min_shared, args.max_docs, args.link)
    return Collation(*limits, floating=not args.word_grams, whole_lines=line_search)


def _build_scoring_config(
    args: Namespace, defaults: align.Scoring = align.Scoring()
) -> align.Scoring:
    closest_witness = (
        args.witness == "closest" if args.witness else defaults.closest_witness
    )
    return align.Scoring(
        args.min_line,
        args.fix_case,
        args.fix_longs,
        tuple(args.fields),
        closest_witness,
    )


def _build_export_config(args: Namespace) -> export.Export:
    return export.Export(
        args.filter, args.lines, args.base, getattr(args, "by_generation", False)
    )


def _build_mining_pipeline(spark: SparkSession, args: Namespace) -> mining.Mining:
    paths = (args.ocr, args.editions, args.output, args.work_dir)
    defaults = mining.Mining
    stage_configs = (
        _build_collation_config(args, defaults.collation),
        _build_scoring_config(args, defaults.scoring),
        _build_export_config(args),
    )
    split_args = (args.weights, args.seed)
    return mining.Mining(
        spark, *paths, args.marker, *stage_configs, *split_args, args.by_content
    )


def _read_scored_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.read_lines(spark, args.input, fields=args.fields)


@_command("import-editions", INPUT_ARG, OUTPUT_ARG, WORK_DIR_ARG, MARKER_ARG)
def _import_editions(spark, args):
    """Clean a directory tree of marked-up edition files and write them as JSON Lines."""
    ingest.import_editions(spark, args.input, args.output, args.work_dir, args.marker)


@_command("load-editions", INPUT_ARG, OUTPUT_ARG, WORK_DIR_ARG)
def _load_editions(spark, args):
    """Validate existing JSON Lines editions and write the valid ones."""
    ingest.load_editions(read_records(spark, args.input, args.work_dir), args.output)


@_command("ingest-alto", INPUT_ARG, OUTPUT_ARG, WORK_DIR_ARG)
def _ingest_alto(spark, args):
    """Parse a directory tree of ALTO files into OCR documents in JSON Lines."""
    ingest.ingest_alto(spark, args.input, args.output, args.work_dir)


@_command("merge-documents", INPUT_ARG, OUTPUT_ARG, BATCH_ARG, WORK_DIR_ARG)
def _merge_documents(spark, args):
    """Upsert ALTO files into a table of the latest valid OCR documents."""
    files = read_files(spark, args.input, args.work_dir, is_ocr_file("path"))
    ingest.merge_documents(files, args.output, args.batch)


@_command(
    "build-corpus",
    INPUT_ARG,
    _arg("editions", help="editions in JSON Lines"),
    OUTPUT_ARG,
    WORK_DIR_ARG,
)
def _build_corpus(spark, args):
    """Combine a directory tree of ALTO files and the editions into one corpus."""
    files = read_files(spark, args.input, args.work_dir, is_ocr_file("path"))
    ingest.build_corpus(files, tables.read_corpus(spark, args.editions), args.output)


@_command("collate", INPUT_ARG, OUTPUT_ARG, FORMAT_ARG, *COLLATION_ARGS)
def _collate(spark, args):
    """Align a corpus's OCR lines with the matching editions."""
    corpus = tables.read_tagged_corpus(spark, args.input)
    align.collate_corpus(
        corpus, args.output, _build_collation_config(args), args.format
    )


@_command(
    "label-lines",
    *(
        DOCUMENTS_ARG,
        EDITIONS_ARG,
        OUTPUT_ARG,
        FORMAT_ARG,
        PER_EDIT_ARG,
        WORK_DIR_ARG,
        MARKER_ARG,
    ),
    _arg(
        "--min-line",
        type=int,
        default=LineSearch.min_length,
        help="least length of a line",
    ),
    _arg(
        "--raw",
        action="store_true",
        help="the inputs are folders of ALTO and edition files",
    ),
)
def _label_lines(spark, args):
    """Align each OCR line with its closest match in any edition, however often that text occurs."""
    settings = (args.output, LineSearch(args.min_line, args.per_edit), args.format)
    if args.raw:
        input_dirs = (args.documents, args.editions)
        return labels.label_files(
            spark, *input_dirs, *settings, args.work_dir, args.marker
        ).count()
    docs = tables.read_documents(spark, args.documents, args.format)
    editions = tables.read_corpus(spark, args.editions, args.format)
    return labels.label_documents(docs, editions, *settings).count()


@_command(
    "passages",
    *(INPUT_ARG, OUTPUT_ARG, FORMAT_ARG, *COLLATION_ARGS),
    _arg(
        "--fields",
        nargs="+",
        default=["ref"],
        help="document fields, or 'expression AS name'",
    ),
    _arg(
        "--filter-pairs",
        default="ref = 1 AND ref2 = 0",
        help="SQL condition on two documents",
    ),
)
def _passages(spark, args):
    """Find passages shared by pairs of documents. The second document's fields are suffixed with 2."""
    corpus = tables.read_tagged_corpus(spark, args.input, with_stored=True)
    fields = dict(
        zip(corpus.selectExpr(*args.fields).columns, map(F.expr, args.fields))
    )
    passage_args = (list(fields), args.filter_pairs, _build_collation_config(args))
    write_table(
        parallel_passages(corpus.withColumns(fields), *passage_args),
        args.output,
        args.format,
    )


@_command("losses", INPUT_ARG, OUTPUT_ARG, FORMAT_ARG, *COLLATION_ARGS)
def _losses(spark, args):
    """Report the OCR documents lost to --max-docs and the limit needed to keep them."""
    corpus = tables.read_tagged_corpus(spark, args.input)
    write_table(
        frequent_gram_losses(corpus, _build_collation_config(args)),
        args.output,
        args.format,
    )


@_command(
    "precision",
    DOCUMENTS_ARG,
    EDITIONS_ARG,
    TRANSCRIPTIONS_ARG,
    OUTPUT_ARG,
    FORMAT_ARG,
    *COLLATION_ARGS,
    *SCORING_ARGS,
    FILTER_ARG,
)
def _precision(spark, args):
    """Mine proofread pages and report label precision against the transcriptions, by match rate."""
    align.measure_precision(
        tables.read_documents(spark, args.documents, args.format),
        tables.read_corpus(spark, args.editions, args.format),
        tables.read_transcriptions(spark, args.transcriptions, args.format),
        *(
            args.output,
            _build_collation_config(args),
            _build_scoring_config(args),
            args.filter,
        ),
    )


@_command(
    "gain", DOCUMENTS_ARG, TRANSCRIPTIONS_ARG, OUTPUT_ARG, FORMAT_ARG, GENERATIONS_ARG
)
def _gain(spark, args):
    """Report each generation's OCR accuracy gain over the previous one on proofread pages."""
    docs = tables.read_documents(spark, args.documents, args.format)
    transcriptions = tables.read_transcriptions(spark, args.transcriptions, args.format)
    write_table(
        estimate_retraining_gain(docs, transcriptions, args.generations),
        args.output,
        args.format,
    )


@_command("score", INPUT_ARG, OUTPUT_ARG, FORMAT_ARG, *SCORING_ARGS)
def _score(spark, args):
    """Score alignments and write the scored lines as JSON Lines."""
    align.score_alignments(
        spark, args.input, args.output, _build_scoring_config(args), args.format
    )


@_command(
    "generate-alto",
    *(
        LINES_ARG,
        OUTPUT_ARG,
        FIELDS_ARG,
        *SELECTION_ARGS,
        BASE_ARG,
        *SCALING_ARGS,
        BY_GENERATION_ARG,
    ),
    _arg("--refresh", action="store_true", help="update an existing folder in place"),
)
def _generate_alto(spark, args):
    """Write a new ALTO training file for each page with selected lines."""
    image_sizes = (
        read_image_sizes(spark, args.images, args.work_dir) if args.scale else None
    )
    export_args = (
        _read_scored_lines(spark, args),
        args.output,
        _build_export_config(args),
        image_sizes,
    )
    if args.refresh:
        return dict(
            export.refresh_training_folder(*export_args)
            .groupBy("action")
            .count()
            .collect()
        )
    return export.generate_training_folder(*export_args)


@_command(
    "patch-alto",
    *(LINES_ARG, OUTPUT_ARG, FIELDS_ARG, *SELECTION_ARGS, WORK_DIR_ARG),
    _arg("--originals", help="the original ALTO files, if not the whole work folder"),
)
def _patch_alto(spark, args):
    """Write the best labels into copies of the original ALTO files."""
    lines = _read_scored_lines(spark, args)
    paths_df = lines.filter(args.filter).selectExpr("id AS path").distinct()
    originals = read_named_files(
        paths_df, args.originals or args.work_dir, args.work_dir
    )
    _, root = storage.split_uri(storage.qualify_path(spark, args.work_dir))
    return export.patch_training_folder(
        lines, originals, args.output, root, args.filter, args.lines
    )


@_command("merge-labels", LINES_ARG, OUTPUT_ARG, BATCH_ARG, FIELDS_ARG, FILTER_ARG)
def _merge_labels(spark, args):
    """Upsert scored lines into a table of each line's best label."""
    export.upsert_labels(
        _read_scored_lines(spark, args), args.output, args.batch, args.filter
    )


@_command(
    "books", OCR_ARG, LINES_ARG, OUTPUT_ARG, FIELDS_ARG, FILTER_ARG, GENERATIONS_ARG
)
def _books(spark, args):
    """Write each book's full text from its latest OCR, using mined labels where available."""
    books.assemble_books(
        _read_scored_lines(spark, args),
        args.ocr,
        args.output,
        args.generations,
        args.filter,
    )


@_command("variants", LINES_ARG, OUTPUT_ARG, FORMAT_ARG, FIELDS_ARG, FILTER_ARG)
def _variants(spark, args):
    """List the words on which all generations agree but the edition differs."""
    variants = scribal_variants(_read_scored_lines(spark, args), predicate=args.filter)
    write_table(variants, args.output, args.format)


@_command(
    "from-alignments",
    INPUT_ARG,
    OUTPUT_ARG,
    FORMAT_ARG,
    *SCORING_ARGS,
    *SELECTION_ARGS,
    BASE_ARG,
    BY_GENERATION_ARG,
)
def _from_alignments(spark, args):
    """Build training files from alignments. Rerun to resume."""
    settings = (_build_scoring_config(args), _build_export_config(args), args.format)
    mining.train_from_alignments(spark, args.input, args.output, *settings)


@_command("compile", INPUT_ARG, OUTPUT_ARG, *SPLIT_ARGS)
def _compile(spark, args):
    """Compile a training folder into a table of normalized lines with train/validation/test splits."""
    export.compile_training_set(spark, args.input, args.output, args.weights, args.seed)


@_command("pending", IMAGES_ARG, OCR_ARG, OUTPUT_ARG, WORK_DIR_ARG, *SCAN_ARGS)
def _pending(spark, args):
    """List the scans that each generation has not yet processed."""
    paths = (args.images, args.ocr, args.output, args.work_dir)
    pending = ingest.list_pending(spark, *paths, args.generations, args.suffixes)
    return dict(pending.groupBy("generation").count().collect())


@_command(
    "mine",
    *MINING_ARGS,
    _arg("--generations", nargs="+", help="the OCR passes to mine, if not all"),
    _arg(
        "--pooled",
        action="store_true",
        help="pool the generations into one training set",
    ),
)
def _mine(spark, args):
    """Build training data from raw OCR and edition files. Rerun to resume."""
    pipeline = _build_mining_pipeline(spark, args)
    (pipeline.pooled if args.pooled else pipeline.each_generation)(args.generations)


@_command(
    "bootstrap",
    *(IMAGES_ARG, *MINING_ARGS, *SCAN_ARGS),
    _arg("--model", required=True, help="the starting model"),
    _arg(
        "--recognizer",
        required=True,
        type=shlex.split,
        help="command from a scan to its ALTO",
    ),
    _arg(
        "--trainer",
        required=True,
        type=shlex.split,
        help="command that fine-tunes a model",
    ),
)
def _bootstrap(spark, args):
    """Iteratively run OCR on all scans, mine labels and fine-tune a model."""
    engine = CommandOcrEngine(args.recognizer, args.trainer)
    scan_args = (args.generations, args.suffixes)
    return bootstrap(
        _build_mining_pipeline(spark, args), engine, args.images, args.model, *scan_args
    )[-1]


@_command(
    "stream",
    *(
        _arg("job", choices=STREAMS, help="what to keep current"),
        INPUT_ARG,
        OUTPUT_ARG,
        FORMAT_ARG,
    ),
    _arg(
        "--interval",
        help="keep running, with batches this far apart, such as '5 minutes'",
    ),
)
def _stream(spark, args):
    """Incrementally update a table as files arrive in a folder."""
    start_query, schema = STREAMS[args.job]
    stream_df = jobs.read_stream(spark, args.input, schema, args.format)
    start_query(stream_df, args.output, interval=args.interval).awaitTermination()


@_command(
    "query",
    _arg(
        "name",
        choices=QUERIES,
        metavar="name",
        help=f"one of {', '.join(sorted(QUERIES))}",
    ),
    *(_arg("collection", help="folder of Parquet tables"), OUTPUT_ARG, FORMAT_ARG),
)
def _query(spark, args):
    """Run a predefined query or report and write the result."""
    write_table(QUERIES[args.name](spark, args.collection), args.output, args.format)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linemine", description="Mine OCR training data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, arguments, handler in _COMMANDS:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for names, kwargs in arguments:
            subparser.add_argument(*names, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linemine").setLevel(logging.INFO)
    summary = args.handler(get_session(f"linemine {args.command}"), args)
    if summary is not None:
        print(summary)
