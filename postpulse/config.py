"""Default parameters of the jobs. Every operator takes these as arguments."""

# Term the producer subscribes to, and the languages it keeps.
TRACK_TERMS = ("covid19",)
TRACK_LANGS = ("en",)

# Hashtags left out of the hashtag counts (exact, case-sensitive match).
EXCLUDED_HASHTAGS = ("COVID19",)

# Count topics the stream job publishes, and the counter each one carries.
COUNT_TOPICS = {
    "word": "word_counts",
    "hashtag": "hashtag_counts",
    "location": "location_counts",
    "sentiment": "sentiment_counts",
}

# Leaderboard sizes: 100 keys for words, hashtags and locations, 5 for sentiment.
DEFAULT_TOP_K = 100
TOP_K_BY_COUNTER = {"word": 100, "hashtag": 100, "location": 100, "sentiment": 5}
TOP_K_BY_TOPIC = {COUNT_TOPICS[c]: k for c, k in TOP_K_BY_COUNTER.items()}

# Stream batch length of the live job and feed sizes of the dashboard.
BATCH_INTERVAL = "800 milliseconds"
FEED_SIZE = 50
POLL_MAX_ENVELOPES = 50

# Word-cloud sizing: the cloud shows the top 100 words, scaled to 1000 for the top one.
WORD_CLOUD_WORDS = 100
WORD_CLOUD_SCALE = 1000.0

# Corpus labels.
NEUTRAL_LABEL = "neutral"
NEGATIVE_LABEL = "negative"

# Hold-out split of the corpus.
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42
