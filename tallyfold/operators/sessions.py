"""Mouse and key events of login sessions: scaling, sequences and summary features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import array_sum
from tallyfold.functions.numbers import clamp, finite_or_null
from tallyfold.operators.core.groups import max_group_rows
from tallyfold.workspace import materialize

# Maps each channel to its maximum event type.
CHANNELS = {"mouse": 2, "key_id": 1, "key_pw": 1}
MAX_KEY_CODE = 2256
# Detector input ranges: pauses in seconds, screen size, and the maximum pointer movement with its scaling unit.
MAX_MOUSE_PAUSE, MAX_KEY_PAUSE = 10, 1
SCREEN_WIDTH, SCREEN_HEIGHT = 1200, 600
MAX_MOVE, MOVE_UNIT = 256, 32

EVENTS_PER_SEGMENT = 256
SEQUENCE_KEY = ["session_id", "channel"]
EVENT_KEY = [*SEQUENCE_KEY, "seq"]
EVENT_FIELDS = (
    "event_type",
    "key_code",
    "interval_scaled",
    "x_scaled",
    "y_scaled",
    "dx_scaled",
    "dy_scaled",
)


def is_valid_event() -> Column:
    """Check that an event has a known channel, a valid type for that channel and, for ``key_id``, a valid key code."""
    channel = F.col("channel")
    max_event_type = F.coalesce(
        *[F.when(channel == name, max_type) for name, max_type in CHANNELS.items()]
    )
    has_valid_key_code = (channel != "key_id") | F.col("key_code").between(
        0, MAX_KEY_CODE
    )
    return (
        channel.isin(*CHANNELS)
        & F.col("event_type").between(0, max_event_type)
        & has_valid_key_code
    )


def scale_events(events: DataFrame) -> DataFrame:
    """Scale and deduplicate valid events. Missing or non-finite values become null rather than being clamped."""
    return _scale_valid_events(events).dropDuplicates(EVENT_KEY)


def _scale_valid_events(events: DataFrame) -> DataFrame:
    is_mouse = F.col("channel") == "mouse"

    def get_mouse_value(name: str) -> Column:
        return F.when(is_mouse, finite_or_null(F.col(name)))

    seconds = finite_or_null(F.col("time_interval")) / 1000
    interval = F.when(is_mouse, clamp(seconds, 0, MAX_MOUSE_PAUSE)).otherwise(
        clamp(seconds, 0, MAX_KEY_PAUSE)
    )
    return events.filter(is_valid_event()).select(
        *EVENT_KEY,
        "event_type",
        F.when(F.col("channel") == "key_id", F.col("key_code")).alias("key_code"),
        interval.alias("interval_scaled"),
        (get_mouse_value("abs_x") / SCREEN_WIDTH).alias("x_scaled"),
        (get_mouse_value("abs_y") / SCREEN_HEIGHT).alias("y_scaled"),
        (clamp(get_mouse_value("diff_x"), -MAX_MOVE, MAX_MOVE) / MOVE_UNIT).alias(
            "dx_scaled"
        ),
        (clamp(get_mouse_value("diff_y"), -MAX_MOVE, MAX_MOVE) / MOVE_UNIT).alias(
            "dy_scaled"
        ),
    )


def event_sequences(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Collect the ordered, scaled ``events`` and their count ``n_events`` for each session and channel.

    One zero event is appended as padding so that an empty channel is still valid model input. Long sequences are
    split into one row per chunk, ordered by ``piece``. Each chunk spans ``chunk_size`` values of ``seq`` (by default
    the maximum group size a task may collect), and only the last chunk is padded.
    """
    chunk_index = F.expr(
        f"seq div {chunk_size or max_group_rows(events.sparkSession)}"
    ).alias("piece")
    scaled = _scale_valid_events(events).select(
        *EVENT_KEY, chunk_index, F.struct(*EVENT_FIELDS).alias("event")
    )
    sorted_events = F.sort_array(F.collect_set(F.struct("seq", "event")))["event"]
    chunks = materialize(
        scaled.groupBy(*SEQUENCE_KEY, "piece").agg(sorted_events.alias("events"))
    )

    sessions = events.select("session_id").distinct()
    channels = sessions.select(
        "session_id", F.explode(F.lit(list(CHANNELS))).alias("channel")
    )
    chunk_sizes = chunks.select(*SEQUENCE_KEY, "piece", F.size("events").alias("size"))
    sequence_lengths = (
        chunk_sizes.unionByName(channels, allowMissingColumns=True)
        .groupBy(*SEQUENCE_KEY)
        .agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("n_events"),
            F.max("piece").alias("last_piece"),
        )
    )
    padding = F.array(F.struct(*[F.lit(0)] * len(EVENT_FIELDS))).cast(
        chunks.schema["events"].dataType
    )
    padded = (
        F.when(F.col("piece").isNull(), padding)
        .when(F.col("piece") == F.col("last_piece"), F.concat("events", padding))
        .otherwise(F.col("events"))
    )
    # Force a sort-merge join: event arrays compress so well that file sizes could trigger an oversized broadcast.
    return sequence_lengths.join(chunks.hint("merge"), SEQUENCE_KEY, "left").select(
        *SEQUENCE_KEY,
        F.coalesce("piece", F.lit(0)).alias("piece"),
        "n_events",
        padded.alias("events"),
    )


def describe_chunks(sequences: DataFrame) -> DataFrame:
    """Summarize each chunk: the full sequence length, its event types and key codes as strings, and its duration."""

    def join_field_values(field: str) -> Column:
        return F.array_join(F.col("events")[field].cast("array<string>"), " ")

    return sequences.select(
        *SEQUENCE_KEY,
        "piece",
        "n_events",
        join_field_values("event_type").alias("event_types"),
        F.when(F.col("channel") == "key_id", join_field_values("key_code")).alias(
            "key_codes"
        ),
        array_sum(F.array_compact("events.interval_scaled")).alias("scaled_duration"),
    )


def describe_sequences(sequences: DataFrame) -> DataFrame:
    """Return one row per sequence with its lengths, event types and key codes as strings, and scaled duration."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("piece", "event_types", "key_codes"))
    )
    grouped = describe_chunks(sequences).groupBy(
        *SEQUENCE_KEY, F.col("n_events").cast("int").alias("n_events")
    )
    return grouped.agg(
        sorted_chunks.alias("pieces"), F.sum("scaled_duration").alias("scaled_duration")
    ).select(
        *SEQUENCE_KEY,
        "n_events",
        (F.col("n_events") + 1).alias("usable_length"),
        F.array_join("pieces.event_types", " ").alias("event_types"),
        F.when(
            F.col("channel") == "key_id", F.array_join("pieces.key_codes", " ")
        ).alias("key_codes"),
        "scaled_duration",
    )


def segment_progress(events: DataFrame) -> DataFrame:
    """Aggregate distinct valid events per sequence segment: count, ``seq`` range, last event type and scaled duration.

    This is a single aggregation, so it also works on a streaming DataFrame. Duplicates are merged map-side before the
    shuffle, and each state row holds at most one segment regardless of session length.
    """
    segment_index = F.expr(f"seq div {EVENTS_PER_SEGMENT}").alias("stretch")
    distinct_events = F.sort_array(
        F.collect_set(F.struct("seq", "event_type", "interval_scaled"))
    )
    return (
        _scale_valid_events(events)
        .groupBy(*SEQUENCE_KEY, segment_index)
        .agg(distinct_events.alias("seen"))
        .select(
            *SEQUENCE_KEY,
            "stretch",
            F.size("seen").alias("n_events"),
            F.array_min("seen.seq").alias("first_seq"),
            F.array_max("seen.seq").alias("last_seq"),
            F.element_at("seen.event_type", -1).alias("last_event_type"),
            array_sum(F.array_compact("seen.interval_scaled")).alias("scaled_duration"),
        )
    )


def sequence_progress(segments: DataFrame) -> DataFrame:
    """Aggregate ``segment_progress`` per sequence. ``n_missing`` counts missing values within its ``seq`` range."""
    return segments.groupBy(*SEQUENCE_KEY).agg(
        F.sum("n_events").alias("n_events"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_event_type", "last_seq").alias("last_event_type"),
        (F.max("last_seq") - F.min("first_seq") - F.sum("n_events") + 1).alias(
            "n_missing"
        ),
        F.sum("scaled_duration").alias("scaled_duration"),
    )


def session_labels(scores: DataFrame) -> DataFrame:
    """Return the maximum ``label`` of each labelled session, ignoring labels other than 0 and 1."""
    return (
        scores.filter(F.col("label").isin(0, 1))
        .groupBy("session_id")
        .agg(F.max("label").alias("label"))
    )


def session_features(events: DataFrame) -> DataFrame:
    """Build a ``features`` array for each session with a valid event, filling missing features with -1.

    The features capture the speed and regularity of each channel and of the pointer path, since scripts tend to be
    fast and regular while humans are slow and erratic.
    """
    agg_exprs = []
    for channel in CHANNELS:
        in_channel = F.col("channel") == channel
        interval = F.when(in_channel, F.col("interval_scaled"))
        log_interval = F.log1p(1000 * interval)
        agg_exprs += [
            F.log1p(F.count_if(in_channel)),
            F.avg(F.when(in_channel, F.col("event_type"))),
        ]
        agg_exprs += [
            F.avg(interval),
            F.stddev(interval),
            F.avg(log_interval),
            F.stddev(log_interval),
        ]
    step_length = F.hypot("dx_scaled", "dy_scaled")
    straightness = F.try_divide(
        F.hypot(F.sum("dx_scaled"), F.sum("dy_scaled")), F.sum(step_length)
    )
    agg_exprs += [F.avg(step_length), F.stddev(step_length), straightness]
    agg_exprs += [
        F.stddev(name)
        for name in ("x_scaled", "y_scaled", "dx_scaled", "dy_scaled", "key_code")
    ]
    features = F.array(
        *[F.coalesce(finite_or_null(expr), F.lit(-1.0)) for expr in agg_exprs]
    )
    return scale_events(events).groupBy("session_id").agg(features.alias("features"))
