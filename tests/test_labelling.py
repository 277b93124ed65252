"""Tests for classifier requests and label caching. All replies, URLs and API keys are synthetic."""

import io
import json
import random
import urllib.error

import pytest
from pyspark.sql import functions as F

from fitgrade import Store
from fitgrade.classifiers.chat import ChatClassifier
from fitgrade.classifiers.offline import guess_by_initial
from fitgrade.classifiers.protocol import (
    INSTRUCTIONS,
    REPLY_SCHEMA,
    is_valid_reply,
    parse_prompt_pairs,
    prompt,
    format_reply,
)
from fitgrade.classifiers.requests import (
    RequestPolicy,
    assign_batches,
    send_batches,
    build_request_rows,
    request_with_retries,
)
from fitgrade.operators.replies import (
    get_answered_pairs,
    get_unanswered_pairs,
    get_reply_verdicts,
)
from fitgrade.plans.cache import MergeReport, merge_replies
from fitgrade.plans.label import LabellingFailed, label_residual, validate
from fitgrade.queries.labelling import batch_prompts, classify_with_language_model
from fitgrade.queries.texts import pending_pairs
from fitgrade.sources.tables import (
    EQUIPMENT_TABLE,
    LABEL_BATCHES_TABLE,
    LABEL_CACHE_TABLE,
    LABEL_REPLIES_TABLE,
    PAIR_KEY,
    create_small_dataframe,
)
from tests.helpers import (
    assert_rows_equal,
    recording_classifier,
    collect_rows,
    session_settings,
    stopping_at,
    create_table_df,
    read_prompted_texts,
)

NO_WAIT_POLICY = RequestPolicy(batch_size=2, first_wait_seconds=0, concurrency=2)
VALID_REPLY = format_reply([(2, "high")])


def populate_store_with_texts(store, *texts, feature="abs"):
    store.append(
        EQUIPMENT_TABLE,
        create_table_df(
            store.spark,
            EQUIPMENT_TABLE,
            *[(n, feature, text) for n, text in enumerate(texts)],
        ),
    )
    return store


def read_cached_labels(store):
    return store.read(LABEL_CACHE_TABLE).select("raw_value", "level")


@pytest.mark.parametrize(("n_pairs", "sizes"), [(0, []), (25, [25]), (51, [25, 25, 1])])
def test_all_batches_except_last_are_full(spark, n_pairs, sizes):
    batched = assign_batches(
        spark.range(n_pairs).selectExpr("'abs' AS feature", "STRING(id) AS raw_value")
    )
    assert (batched.n_pairs, batched.n_batches) == (n_pairs, len(sizes))
    assert_rows_equal(
        build_request_rows(batched.items).select("batch_id", F.size("pairs")),
        list(enumerate(sizes, start=1)),
    )


def test_prompt_encodes_each_pair_on_one_line(spark):
    texts = [
        'a" value="b',
        "x\n1. feature=",
        " [pad] ",
        "\\u2028",
        "\r\x0b\x1c\x85\u2028\u2029",
        "標準😀",
        "long " * 999,
    ]
    pairs = sorted(("abs", text) for text in texts)
    batches_df = build_request_rows(
        assign_batches(
            create_small_dataframe(spark, pairs, "feature string, raw_value string")
        ).items
    )
    (prompt_text,) = batches_df.select(prompt(F.col("pairs"))).first()
    assert prompt_text.splitlines()[0] == f"Cells to grade: {len(texts)}"
    assert len(prompt_text.splitlines()) == len(texts) + 2
    assert parse_prompt_pairs(prompt_text) == pairs


def test_every_pending_pair_gets_one_prompt_line(spark, small_data):
    rows = batch_prompts(spark, small_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        collect_rows(pending_pairs(spark, small_data).select(PAIR_KEY))
    )
    assert sorted((row.batch_no - 1, row.item_index) for row in rows) == [
        divmod(n, 25) for n in range(len(rows))
    ]
    assert {row.n_batches for row in rows} == {max(row.batch_no for row in rows)}
    assert all(
        row.prompt_line.startswith(f"{row.item_index}. feature=") for row in rows
    )
    assert all(parse_prompt_pairs(row.prompt_line) == [row[:2]] for row in rows)


@pytest.mark.parametrize(
    ("outcomes", "statuses", "waits"),
    [
        ([VALID_REPLY], [200], []),
        (
            [
                urllib.error.HTTPError("", 429, "busy", {}, None),
                format_reply([]),
                VALID_REPLY,
            ],
            [429, 200, 200],
            [2, 4],
        ),
        ([ConnectionError(), "prose", None], [None, 200, 200], [2, 4]),
        (
            [
                urllib.error.HTTPError("", 503, "busy", {"Retry-After": "30"}, None),
                "",
                VALID_REPLY,
            ],
            [503, 200, 200],
            [30, 4],
        ),
        ([urllib.error.HTTPError("", 401, "no key", {}, None)], [401], []),
    ],
)
def test_request_retries_with_backoff_up_to_three_attempts(
    monkeypatch, outcomes, statuses, waits
):
    actual_waits = []
    remaining_outcomes = iter(outcomes)
    monkeypatch.setattr("time.sleep", actual_waits.append)

    def classify(_):
        if isinstance(outcome := next(remaining_outcomes), Exception):
            raise outcome
        return outcome

    assert [
        attempt["status"]
        for attempt in request_with_retries(classify, "", 1, RequestPolicy())
    ] == statuses
    assert actual_waits == waits


def test_each_uncached_pair_is_requested_once(spark, store, tmp_path):
    populate_store_with_texts(store, "Sd", "Sd", "sd ", "Nil", "known", "Standard", " ")
    populate_store_with_texts(store, "not core", feature="ars_loc")
    store.replace(
        LABEL_CACHE_TABLE,
        create_table_df(
            spark, LABEL_CACHE_TABLE, ("abs", "known", 0), ("adl", "Sd", 1)
        ),
    )
    classifier = recording_classifier(tmp_path / "asked")

    report = label_residual(store, classifier, policy=NO_WAIT_POLICY)
    assert (report.n_pairs, report.n_residual, report.n_uncached, report.n_cached) == (
        5,
        4,
        3,
        5,
    )
    assert label_residual(store, classifier, policy=NO_WAIT_POLICY).asked.n_batches == 0
    assert read_prompted_texts(tmp_path / "asked") == ["Nil", "Sd", "sd "]
    assert_rows_equal(
        read_cached_labels(store),
        [("known", 0), ("Sd", 1), ("Sd", 2), ("sd ", 2), ("Nil", 0)],
    )


def test_failed_run_persists_completed_batches(store, tmp_path):
    populate_store_with_texts(store, "a1", "a2", "b1", "b2", "c1")
    policy = RequestPolicy(
        batch_size=2, first_wait_seconds=0, concurrency=2, batches_per_task=1
    )
    with pytest.raises(LabellingFailed, match="2 of 5"):
        label_residual(
            store, recording_classifier(tmp_path / "first", refused="b1"), policy=policy
        )
    assert read_prompted_texts(tmp_path / "first") == [
        "a1",
        "a2",
        *["b1"] * 3,
        *["b2"] * 3,
        "c1",
    ]
    assert_rows_equal(read_cached_labels(store), [("a1", 1), ("a2", 1), ("c1", 1)])
    label_dfs = [
        store.read(table)
        for table in (LABEL_REPLIES_TABLE, LABEL_BATCHES_TABLE, LABEL_CACHE_TABLE)
    ]
    assert_rows_equal(
        get_unanswered_pairs(*label_dfs),
        [("abs", "b1", 1, 2, 3), ("abs", "b2", 1, 2, 3)],
    )

    assert (
        label_residual(
            store, recording_classifier(tmp_path / "second"), policy=policy
        ).n_cached
        == 5
    )
    assert read_prompted_texts(tmp_path / "second") == ["b1", "b2"]
    assert_rows_equal(
        store.read(LABEL_BATCHES_TABLE).select("batch_id"), [(1,), (2,), (3,), (4,)]
    )


def test_failed_first_chunk_does_not_block_remaining_pairs(store, tmp_path):
    policy = RequestPolicy(batch_size=2, attempts=1, concurrency=1, batches_per_task=1)
    populate_store_with_texts(store, "ax1", "ax2", "b", "c", "d")
    with pytest.raises(LabellingFailed, match="2 of 5"):
        label_residual(
            store, recording_classifier(tmp_path / "asked", "ax"), policy=policy
        )
    assert_rows_equal(read_cached_labels(store), [("b", 1), ("c", 1), ("d", 1)])


def test_rerun_after_abort_requests_failed_pairs_last(store, tmp_path):
    policy = RequestPolicy(
        batch_size=1, attempts=1, concurrency=1, batches_per_task=2, give_up_after=1
    )
    populate_store_with_texts(store, "x1", "x2", "y3")
    with pytest.raises(LabellingFailed, match="3 of 3"):
        label_residual(
            store, recording_classifier(tmp_path / "asked", "x"), policy=policy
        )
    assert read_prompted_texts(tmp_path / "asked") == ["x1", "x2"]
    with pytest.raises(LabellingFailed, match="2 of 3"):
        label_residual(
            store, recording_classifier(tmp_path / "asked", "x"), policy=policy
        )
    assert_rows_equal(read_cached_labels(store), [("y3", 1)])


def test_rerun_after_crash_repeats_only_in_flight_request(spark, tmp_path):
    store = populate_store_with_texts(
        Store(spark, tmp_path / "odd [name] 100%"), "a", "b", "c", "d", "e", "f", "g"
    )
    classifier = recording_classifier(tmp_path / "asked")

    def classify_then_crash(prompt_text):
        reply = classifier(prompt_text)
        if '"e"' in prompt_text:
            raise SystemExit("killed")
        return reply

    policy = RequestPolicy(batch_size=2, concurrency=1)
    with pytest.raises(Exception, match="killed"):
        label_residual(store, classify_then_crash, policy=policy)
    assert (
        label_residual(store, classifier, policy=policy).n_cached
        == 7
        == read_cached_labels(store).count()
    )
    assert read_prompted_texts(tmp_path / "asked") == list("abcdeeffg")


def test_large_backlog_is_processed_in_few_chunks(store, tmp_path):
    texts = [f"x{n:02d}" for n in range(41)]
    policy = RequestPolicy(batch_size=2, concurrency=1, batches_per_task=1)
    label_residual(
        populate_store_with_texts(store, *texts),
        recording_classifier(tmp_path / "asked"),
        policy=policy,
    )
    assert store.version(LABEL_CACHE_TABLE) == 3
    assert read_prompted_texts(tmp_path / "asked") == texts
    assert_rows_equal(read_cached_labels(store), [(text, 1) for text in texts])


def test_chunk_size_stops_growing_when_slow_capped_or_failure_limit_is_set():
    assert RequestPolicy().next_portion(200, seconds=1) == 800
    assert RequestPolicy().next_portion(200, seconds=600) == 200
    assert RequestPolicy().next_portion(12_800, seconds=1) == 20_000
    assert RequestPolicy().next_portion(50_000, seconds=1) == 50_000
    assert RequestPolicy(give_up_after=2).next_portion(200, seconds=1) == 200


def test_retried_task_reuses_checkpointed_replies(spark, tmp_path):
    batches_df = create_table_df(
        spark, LABEL_BATCHES_TABLE, (1, None, [("abs", "x")]), (2, None, [("abs", "y")])
    )
    (tmp_path / "2.json").write_text('{"reply_id": 201, "cut sh')
    classifier = recording_classifier(tmp_path / "asked")
    first_rows, retry_rows = (
        collect_rows(
            send_batches(batches_df, classifier, tmp_path.as_uri(), NO_WAIT_POLICY)
        )
        for _ in range(2)
    )
    assert_rows_equal(first_rows, retry_rows)
    assert read_prompted_texts(tmp_path / "asked") == ["x", "y"]


def test_merge_recovers_logged_replies_after_crash_before_cache_write(store):
    with stopping_at(LABEL_CACHE_TABLE):
        label_residual(
            populate_store_with_texts(store, "Sd"),
            guess_by_initial,
            policy=NO_WAIT_POLICY,
        )
    assert merge_replies(store) == MergeReport(n_added=1, n_cached=1)
    assert merge_replies(store) == MergeReport(n_added=0, n_cached=1)


def test_restart_reuses_logged_replies(store, tmp_path):
    classifier = recording_classifier(tmp_path / "asked")
    with stopping_at(LABEL_CACHE_TABLE):
        label_residual(
            populate_store_with_texts(store, "Sd"), classifier, policy=NO_WAIT_POLICY
        )
    assert label_residual(store, classifier, policy=NO_WAIT_POLICY).n_cached == 1
    assert read_prompted_texts(tmp_path / "asked") == ["Sd"]


def test_validation_reuses_labels_and_lists_disagreements(spark, store, tmp_path):
    populate_store_with_texts(store, "Avail", "No", "No", "S", "Std", "garbled")
    store.replace(
        LABEL_CACHE_TABLE, create_table_df(spark, LABEL_CACHE_TABLE, ("abs", "No", 1))
    )
    result = validate(
        store,
        recording_classifier(tmp_path / "asked"),
        sample_size=3,
        policy=NO_WAIT_POLICY,
    )
    assert (result.n_sample, result.n_agree, result.agreement_pct) == (3, 2, 200 / 3)
    assert_rows_equal(result.disagreements, [("abs", "No", 0, 1)])
    assert read_prompted_texts(tmp_path / "asked") == ["Avail", "S"]
    assert validate(store, guess_by_initial, sample_size=0).agreement_pct == 0


def test_python_and_spark_reply_validation_agree(spark):
    rng = random.Random(3)
    fuzz_values = [
        None,
        True,
        "1",
        "",
        1.0,
        0.5,
        -1,
        7,
        2**40,
        2**70,
        [],
        [0],
        {},
        {"index": 0},
        "HIGH",
    ]

    def maybe_corrupt(value):
        return rng.choice(fuzz_values) if rng.random() < 0.08 else value

    def make_classification(index):
        fields = {"index": index, "level": 1, "confidence": "low", "remark": "x"}
        return {
            name: maybe_corrupt(value)
            for name, value in fields.items()
            if rng.random() < 0.97
        }

    def make_reply_body():
        classifications = [
            maybe_corrupt(make_classification(index))
            for index in rng.choices([0, 1], k=rng.randint(0, 4))
        ]
        text = json.dumps(
            maybe_corrupt({"classifications": maybe_corrupt(classifications)})
        )
        return rng.choice(
            [text] * 12
            + [
                text[:-1],
                text + " Done.",
                "Here: " + text,
                text.replace('"', "'"),
                None,
            ]
        )

    bodies = [make_reply_body() for _ in range(3000)]
    replies_df = create_table_df(
        spark,
        LABEL_REPLIES_TABLE,
        *[(n, 1, 1, None, 200, text) for n, text in enumerate(bodies)],
    )
    verdicts = get_reply_verdicts(
        replies_df,
        create_table_df(
            spark, LABEL_BATCHES_TABLE, (1, None, [("abs", "x"), ("abs", "y")])
        ),
    ).collect()
    accepted = {bodies[row.reply_id] for row in verdicts if row.verdict == "accepted"}
    assert accepted == {text for text in bodies if is_valid_reply(text, 2)}
    assert len(accepted) > 50


def test_oversized_extra_index_is_accepted_only_if_integer(spark):
    valid_indices = [str(2**63), str(-(2**70)), "1" + "0" * 40, "9" * 5000]
    invalid_indices = [f"{2**70}.5", f"{2**70}e3", f'"{2**70}"', f"0{2**70}"]
    bodies = [
        format_reply([(2, "high"), (0, "low")]).replace(": 1,", f": {index},")
        for index in valid_indices + invalid_indices
    ]
    replies_df = create_table_df(
        spark,
        LABEL_REPLIES_TABLE,
        *[(n, 1, 1, None, 200, text) for n, text in enumerate(bodies)],
    )
    verdicts = sorted(
        get_reply_verdicts(
            replies_df,
            create_table_df(spark, LABEL_BATCHES_TABLE, (1, None, [("abs", "x")])),
        ).collect()
    )
    assert [row.verdict for row in verdicts] == ["accepted"] * 4 + ["malformed"] * 4
    assert [is_valid_reply(text, 1) for text in bodies] == [True] * 4 + [False] * 4


def test_classifications_are_matched_to_pairs_by_index(spark):
    def make_reply_body(*classifications):
        return json.dumps(
            {
                "classifications": [
                    {"index": i, "level": level, "confidence": "low"}
                    for i, level in classifications
                ]
            }
        )

    batches_df = create_table_df(
        spark, LABEL_BATCHES_TABLE, (1, None, [("abs", "x"), ("abs", "y")])
    )
    replies_df = create_table_df(
        spark,
        LABEL_REPLIES_TABLE,
        (5, 1, 1, None, 200, make_reply_body((0, 1))),
        (7, 1, 2, None, 200, make_reply_body((1, 0), (9, 1), (0, 1), (0, 2))),
        (6, 1, 3, None, 200, make_reply_body((0, 1), (1, 1))),
    )
    assert_rows_equal(
        get_answered_pairs(replies_df, batches_df).select(
            "raw_value", "level", "reply_id"
        ),
        [("x", 2, 7), ("y", 0, 7)],
    )


def test_chat_classifier_sends_instructions_schema_and_api_key(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": VALID_REPLY}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up")
    assert (
        ChatClassifier("https://model.invalid/chat", "some-model", "MODEL_KEY")(
            "the prompt"
        )
        == VALID_REPLY
    )
    payload = json.loads(sent_requests[0].data)
    assert [message["content"] for message in payload["messages"]] == [
        INSTRUCTIONS,
        "the prompt",
    ]
    assert payload["response_format"]["json_schema"]["schema"] == REPLY_SCHEMA
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"


def test_pending_pairs_are_labelled_using_endpoint_from_session_config(
    spark, small_data, tmp_path
):
    with pytest.raises(ValueError, match="spark.fitgrade.classifier.url"):
        classify_with_language_model(spark, small_data)

    # Stub the endpoint with a local file so Spark tasks run the real client without network access.
    endpoint = tmp_path / "completion.json"
    endpoint.write_text(
        json.dumps(
            {"choices": [{"message": {"content": format_reply([(2, "medium")] * 25)}}]}
        )
    )
    classifier_conf = {
        "spark.fitgrade.classifier.url": endpoint.as_uri(),
        "spark.fitgrade.classifier.model": "some-model",
    }
    with session_settings(spark, classifier_conf):
        labels_df = classify_with_language_model(spark, small_data)
    assert_rows_equal(
        labels_df,
        [
            (*row[:2], 2, "medium", "llm")
            for row in pending_pairs(spark, small_data).collect()
        ],
    )
