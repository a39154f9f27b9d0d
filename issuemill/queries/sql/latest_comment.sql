SELECT seq, latest_comment FROM flat
