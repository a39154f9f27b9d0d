SELECT seq, date_created, date_updated FROM flat
