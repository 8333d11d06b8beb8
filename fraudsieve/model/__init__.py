"""Components fitted to data: the random forest, its preprocessing, and the models it is compared with."""
