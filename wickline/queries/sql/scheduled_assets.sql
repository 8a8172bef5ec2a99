SELECT * FROM main.assets WHERE scheduled
