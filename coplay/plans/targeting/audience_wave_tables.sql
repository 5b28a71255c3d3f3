SELECT wave, aid FROM waves
