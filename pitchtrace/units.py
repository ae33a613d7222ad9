"""Constants for the video frame rate, pitch dimensions and common table keys."""

FPS = 10

# Durations, in frames.
MINUTE = 60 * FPS
TWO_MINUTES = 2 * MINUTE
FIVE_MINUTES = 5 * MINUTE

# Conversion factor from metres per frame to km/h.
METRES_PER_FRAME_TO_KMH = 3.6 * FPS

# Half-length and half-width of a standard pitch, measured from the centre spot.
HALF_PITCH_METRES = (52.5, 34.0)
# Distance from the halfway line to either boundary of the middle third.
THIRD_METRES = 17.5

FRAME_KEY = ("match_id", "frame")
OBJECT_KEY = ("match_id", "trackable_object")
PASSAGE_KEY = ("match_id", "passage")
PASSAGE_FRAME_KEY = (*PASSAGE_KEY, "frame")
PERIOD_KEY = ("match_id", "period")
TRACK_KEY = ("match_id", "track_id")
WINDOW_KEY = ("match_id", "window_id")
