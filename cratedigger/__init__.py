"""cratedigger: a Spark-native music-discovery engine.

From seed playlists it finds the credited artists' new releases, filters them by
genre, blacklist, audio features and credits, suppresses re-releases, clusters
and classifies tracks, and delivers ordered playlists.  Every job is a
DataFrame plan over landed payload tables; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
