SELECT * FROM ${countries/continent_averages} WHERE measure = 'lifeExp'
