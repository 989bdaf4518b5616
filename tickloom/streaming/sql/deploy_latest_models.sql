-- uses: current_models
SELECT symbol, model_id, saved_at, intercept, w_open, w_high, w_low, w_close, w_volume, n_train
FROM current_models
