"""Tests that models outperform their baselines on holdout data. Messages built here are synthetic."""

import json
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from moodwire.jobs import training
from moodwire.learning import text_models
from moodwire.learning.forecast import forecast_activity
from moodwire.learning.returns import predict_returns
from moodwire.learning.topics import discover_topics
from moodwire.operators.lexicon import score_with_lexicon
from moodwire.queries import learning
from moodwire.queries.learning import HOLDOUT_START as CUT
from moodwire.schemas import EMOTIONS
from moodwire.sources.batches import read_batches
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.releases import latest_release, read_release
from moodwire.streaming import routing
from moodwire.streaming.runner import Run
from tests.comparison import assert_same_table, rows, run_sql
from tests.frames import make_df, record, stored
from tests.odd_tables import write_table


@pytest.fixture
def history(spark, sample_tables):
    return read_table(spark, sample_tables, "message_history")


def make_labelled_messages(spark, emotion, seconds=0):
    messages = [
        stored(n, seconds, content="zap", emotion=emotion, sentiment=1.0)
        for n in range(200)
    ]
    return make_df(spark, "message_history", messages)


def test_emotion_classifier(spark, history, tmp_path):
    holdout_df = training.train_emotion_model(history, CUT, tmp_path)
    report = training.read_report(spark, tmp_path)
    examples_df = text_models.emotion_examples(history).where(col("timestamp") >= CUT)
    assert (
        holdout_df.where("emotion = predicted").count() / examples_df.count()
        == report["accuracy"]
    )
    assert report["accuracy"] >= report["baseline_accuracy"] + 0.2

    loaded_model = text_models.load_model(latest_release(spark, tmp_path / "model"))
    assert rows(
        text_models.predict_emotion(loaded_model, examples_df), *holdout_df.columns
    ) == rows(holdout_df)
    blank_df = text_models.predict_emotion(
        loaded_model, make_df(spark, "content string", [(" ",)])
    )
    assert rows(blank_df, "predicted", "confidence") == [("neutral", 1.0)]


def test_sentiment_regressor(spark, history, tmp_path):
    holdout_pdf = training.train_sentiment_model(history, CUT, tmp_path).toPandas()
    report = training.read_report(spark, tmp_path)
    assert holdout_pdf["predicted"].between(-1, 1).all()
    rmse = np.sqrt(np.mean((holdout_pdf["predicted"] - holdout_pdf["sentiment"]) ** 2))
    assert report["rmse"] == pytest.approx(rmse)
    assert rmse <= 0.85 * report["baseline_rmse"]

    loaded_model = text_models.load_model(latest_release(spark, tmp_path / "model"))
    blank_df = text_models.predict_sentiment(
        loaded_model, make_df(spark, "content string", [("",)])
    )
    assert rows(blank_df, "predicted") == [(0.0,)]


@pytest.fixture
def planted(tmp_path):
    """Write messages whose labels are determined by one keyword, plus edge cases in both splits."""
    labels_by_word = {
        "yay": (0.8, "happy"),
        "grr": (-0.8, "angry"),
        "meh": (0.0, "neutral"),
    }
    edge_cases = [
        (None, 0.0, "sad"),
        ("\u00a0", 1.0, "sad"),
        ("!!!", -1.0, "sad"),
        ("yay", 7.0, "Happy"),
    ]
    examples = [
        (f"so {word.upper()} w{'x' * n}", *labels_by_word[word])
        for word in labels_by_word
        for n in range(40)
    ]
    messages = [
        stored(
            len(examples + edge_cases) * split_index + n,
            content=content,
            sentiment=sentiment,
            emotion=emotion,
        )
        | {"timestamp": timestamp}
        for split_index, timestamp in enumerate([CUT - timedelta.resolution, CUT])
        for n, (content, sentiment, emotion) in enumerate(examples + edge_cases)
    ]
    write_table(tmp_path, "message_history", [messages])
    return tmp_path


def test_classifier_recovers_synthetic_labels(spark, planted):
    *regular_rows, blank_row, punctuation_row = rows(
        learning.learn_emotion_classifier(spark, planted)
    )
    assert [label == predicted for _, label, predicted in regular_rows] == [True] * 120
    assert blank_row[2] == "neutral" and punctuation_row[2] in EMOTIONS


def test_regressor_recovers_synthetic_scores(spark, planted):
    *regular_rows, blank_row, punctuation_row = rows(
        learning.learn_sentiment_regressor(spark, planted)
    )
    assert [abs(score - predicted) < 0.2 for _, score, predicted in regular_rows] == [
        True
    ] * 120
    assert blank_row[2] == 0 and -1 <= punctuation_row[2] <= 1


def test_holdout_rows_do_not_leak_into_text_model_training(spark, tmp_path):
    holdout_df = make_labelled_messages(spark, "fearful", seconds=40 * 86_400)
    emotions_df = training.train_emotion_model(
        make_labelled_messages(spark, "angry").union(holdout_df), CUT, tmp_path / "a"
    )
    assert rows(emotions_df.select("predicted").distinct()) == [("angry",)]
    sentiments_df = training.train_sentiment_model(holdout_df, CUT, tmp_path / "b")
    assert rows(sentiments_df.select("predicted").distinct()) == [(0.0,)]


def test_high_confidence_local_labels_mostly_agree_with_hosted_model(
    spark, sample_tables
):
    routed_df = learning.stream_confidence_routing(spark, sample_tables)
    records_df = read_table(spark, sample_tables, "chat_records")
    assert rows(routed_df, "message_id") == rows(
        records_df.select("message_id").distinct()
    )
    assert routed_df.where("(route = 'hosted') != (confidence < 0.7)").isEmpty()
    audit_df = routing.audit_routes(
        routed_df, read_table(spark, sample_tables, "model_responses")
    )
    audit_by_route = {row["route"]: row for row in audit_df.collect()}
    assert (
        audit_by_route["local"]["messages"] >= audit_by_route["hosted"]["messages"] / 3
    )
    assert audit_by_route["local"]["agreement"] >= 0.75


def test_routing_uses_same_model_across_restarts(spark, tmp_path):
    models_path, labels_path, queue_path = (
        str(tmp_path / name) for name in ("models", "labels", "queue")
    )
    initial_records = [record(1, "zap"), record(2, " ")]
    for emotion, input_records in (
        ("sad", initial_records),
        ("angry", [*initial_records, record(3, "zap"), record(4, "eh")]),
    ):
        examples_df = make_labelled_messages(spark, emotion).union(
            make_labelled_messages(spark, "happy").replace("zap", "yay")
        )
        text_models.save_model(
            text_models.train_emotion_classifier(examples_df), models_path
        )
        write_table(tmp_path, "chat_records", [input_records])
        records_df = stream_table(spark, tmp_path, "chat_records")
        run_config = Run(str(tmp_path / "run"))
        routing.route_by_confidence(
            records_df, models_path, labels_path, queue_path, run_config
        ).awaitTermination()
    routes = rows(
        routing.read_routed(spark, labels_path), "message_id", "route", "predicted"
    )
    assert routes[:-1] == [
        (1, "local", "sad"),
        (2, "blank", "neutral"),
        (3, "local", "sad"),
    ]
    [(message_id, request)] = rows(
        read_batches(spark, queue_path, "message_id long, request string", "json")
    )
    assert (message_id, json.loads(request)["messages"][1]["content"]) == (4, "eh")


def test_offline_scorer_meets_accuracy_threshold_with_learned_lexicon(
    spark, sample_tables, history
):
    examples_df = text_models.emotion_examples(history).withColumnRenamed(
        "emotion", "stored"
    )
    scored_df = score_with_lexicon(
        examples_df, learning.learn_lexicon(spark, sample_tables)
    )
    assert scored_df.agg(avg(expr("int(emotion = stored)"))).first()[0] > 0.6


def test_segments_have_low_within_cluster_variance(spark, history, tmp_path):
    chatters_pdf = training.segment_chatters(history, tmp_path).toPandas()
    shares = np.stack(chatters_pdf["shares"])
    segments = chatters_pdf["segment"].to_numpy()
    centroids = np.array(rows(read_release(spark, tmp_path / "centres")))
    assert centroids[:, 0].tolist() == [0, 1, 2, 3, 4]
    squared_distances = ((shares[:, None] - centroids[None, :, 2:]) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    squared_errors = squared_distances[np.arange(len(shares)), segments]
    assert squared_errors.sum() <= 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_segment_features_match_reference_sql(spark, odd_tables):
    shares_sql = ", ".join(
        f"count_if(emotion = '{label}') / count(*)" for label in EMOTIONS
    )
    sql = f"""
        SELECT chatter_name, count(*) AS messages, [{shares_sql}] AS shares FROM message_history
        WHERE chatter_name IS NOT NULL AND emotion IN {EMOTIONS} GROUP BY 1 HAVING messages >= 5"""
    result_df = learning.segment_chatters(spark, odd_tables)
    assert_same_table(result_df.drop("segment"), run_sql(odd_tables, sql))


def test_return_predictions(spark, sample_tables, history, tmp_path):
    sql = f"""
        SELECT channel, chatter_name, count(*) FILTER (timestamp < '{CUT}') AS messages,
            bool_or(timestamp >= '{CUT}' AND timestamp - INTERVAL 48 HOURS < '{CUT}') AS returned
        FROM message_history WHERE channel IS NOT NULL AND chatter_name IS NOT NULL
        GROUP BY ALL HAVING messages > 0"""
    result_df = training.predict_returns(history, CUT, tmp_path)
    assert_same_table(result_df.drop("probability"), run_sql(sample_tables, sql))

    chatters_pdf = (
        result_df.toPandas().set_index(["channel", "chatter_name"]).sort_index()
    )
    positive_scores, negative_scores = (
        chatters_pdf["probability"][chatters_pdf["returned"] == label]
        for label in (True, False)
    )
    auc = (
        np.sign(positive_scores.to_numpy()[:, None] - negative_scores.to_numpy()).mean()
        + 1
    ) / 2
    assert auc >= 0.62
    assert training.read_report(spark, tmp_path) == {
        "area_under_roc": pytest.approx(auc, abs=0.01)
    }

    no_holdout_pdf = predict_returns(
        history.where(col("timestamp") < CUT), CUT
    ).toPandas()
    no_holdout_pdf = no_holdout_pdf.set_index(["channel", "chatter_name"]).sort_index()
    np.testing.assert_allclose(
        no_holdout_pdf["probability"], chatters_pdf["probability"], atol=1e-9
    )


def test_activity_forecast(spark, sample_tables, history, tmp_path):
    sql = f"""
        WITH hours AS (
            SELECT channel, unnest(range(24)) AS ahead,
                count(*) FILTER (timestamp + INTERVAL 120 HOURS >= '{CUT}') / 120 AS baseline
            FROM message_history WHERE channel IS NOT NULL AND timestamp < '{CUT}' GROUP BY channel)
        SELECT hours.channel, '{CUT}'::TIMESTAMPTZ + to_hours(ahead) AS hour_start,
            count(message_id) AS actual, baseline
        FROM hours LEFT JOIN message_history m
            ON m.channel = hours.channel AND date_diff('hour', '{CUT}', timestamp) = ahead
        GROUP BY ALL"""
    result_df = training.forecast_activity(history, CUT, tmp_path)
    assert_same_table(result_df.drop("forecast"), run_sql(sample_tables, sql))
    report = training.read_report(spark, tmp_path)
    assert report["forecast_error"] <= 0.7 * report["baseline_error"]
    no_holdout_df = forecast_activity(history.where(col("timestamp") < CUT), CUT)
    assert rows(no_holdout_df.drop("actual")) == rows(result_df.drop("actual"))


def test_return_labels_and_hourly_forecast_reflect_daily_chatters(spark, tmp_path):
    def make_message(name, offset_hours, **fields):
        return stored(0, chatter_name=name, **fields) | {
            "timestamp": CUT + timedelta(hours=offset_hours)
        }

    messages = [
        make_message(f"regular{n}", 24 * day + 5)
        for n in range(20)
        for day in range(-6, 1)
    ]
    messages += [make_message(f"guest{n}", 5 - 24 * (3 + n % 3)) for n in range(30)]
    messages += [
        make_message("guest0", 48),
        make_message(None, -500),
        make_message("x", -1, channel=None),
    ]
    write_table(
        tmp_path,
        "message_history",
        [[*messages, make_message("new", 0, channel="later")]],
    )

    chatters = rows(
        learning.predict_chatter_return(spark, tmp_path), "probability", "returned"
    )
    assert [returned for _, returned in chatters] == [False] * 30 + [True] * 20
    hourly_forecasts = [
        row[2:] for row in rows(learning.forecast_chat_activity(spark, tmp_path))
    ]
    assert hourly_forecasts == [
        (20, 130 / 120, 26) if hour == 5 else (0, 130 / 120, 0) for hour in range(24)
    ]


def test_topic_discovery_recovers_synthetic_topics_and_sentiment(spark, tmp_path):
    words_by_sentiment = {
        0.5: ["oven", "flour", "salt", "pan", "dough"],
        -0.5: ["tyre", "lap", "brake", "pit", "grid"],
        0.0: ["rook", "pawn", "check", "fork", "mate"],
        1.0: ["chord", "tempo", "drum", "solo", "riff"],
    }
    rng, messages = random.Random(0), []
    for message_id in range(2400):
        sentiment = list(words_by_sentiment)[message_id % 4]
        content = " ".join(
            [
                *rng.sample(words_by_sentiment[sentiment], 2),
                rng.choice(["the", "so", "lol"]),
            ]
        )
        messages.append(
            stored(
                message_id,
                channel=f"c{message_id % 40}",
                content=content,
                sentiment=sentiment,
            )
        )
    messages += [stored(-1, content=None), stored(-2, channel=None, content="oven")]
    write_table(tmp_path, "message_history", [messages])
    topics = learning.discover_chat_topics(spark, tmp_path).collect()
    dominant_topics = [row for row in topics if row["share"] > 0.9]
    assert len(dominant_topics) == 40
    assert all(
        set(row["top_words"]) <= set(words_by_sentiment[row["avg_sentiment"]])
        for row in dominant_topics
    )


def test_messages_without_distinctive_words_get_null_topic(spark):
    assert rows(discover_topics(make_labelled_messages(spark, "sad"))) == [
        ("c", None, None, 200, 1.0, 1.0)
    ]


def test_every_channel_gets_a_topic_at_high_cardinality(spark):
    history_df = spark.range(25_000 * 5).selectExpr(
        "translate(string(id div 5), '0123456789', 'abcdefghij') AS channel",
        "concat(channel, ' ', id % 5) AS content",
        "0.5 AS sentiment",
    )
    assert (
        discover_topics(history_df, max_topics=5).where("topic IS NOT NULL").count()
        == 25_000
    )


def test_channel_emote_is_most_similar_to_global_emote_with_same_emotion(
    spark, tmp_path
):
    words_by_emotion = {
        "Joy": ["love", "great", "yes"],
        "Cry": ["sad", "loss", "pity"],
        "Eek": ["run", "dark"],
    }
    rng, records = random.Random(0), []
    for message_id in range(600):
        emotion = rng.choice(list(words_by_emotion))
        emote = rng.choice(["all", "our"]) + emotion
        filler = f"the word{rng.randrange(30)}"
        records.append(
            record(
                message_id, f"{filler} {rng.choice(words_by_emotion[emotion])} {emote}"
            )
        )
    emote_entries = [
        {"channel": None, "name": f"all{emotion}"} for emotion in words_by_emotion
    ]
    emote_entries += [
        {"channel": "c", "name": f"our{emotion}"} for emotion in words_by_emotion
    ]
    write_table(tmp_path, "emote_dictionary", [emote_entries, emote_entries])
    write_table(tmp_path, "chat_records", [records, records[:9], [record(-1, None)]])
    nearest_df = learning.learn_similar_emotes(spark, tmp_path).where("place = 1")
    pairs = rows(
        nearest_df.where("name LIKE 'our%'"), "name", "similar_to", "similarity"
    )
    assert [pair[:2] for pair in pairs] == [
        (f"our{emotion}", f"all{emotion}") for emotion in sorted(words_by_emotion)
    ]
    assert all(0.8 < similarity <= 1 for *_, similarity in pairs)
