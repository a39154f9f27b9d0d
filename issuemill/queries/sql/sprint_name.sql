SELECT seq, sprint FROM flat
