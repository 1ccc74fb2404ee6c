-- For each labelled photo and slot of the seven-label model: the target, the logit and the binary cross-entropy.
-- uses: usable_photo_scores, photo_dataset_labels
SELECT model, slot::INT AS slot, multi_hot[slot + 1]::INT AS t, logits[slot + 1] AS z,
       greatest(if(t = 1, -z, z), 0) + ln(1 + exp(-abs(z))) AS entropy
FROM usable_photo_scores JOIN photo_dataset_labels USING (photo_id), range(7) slots(slot)
WHERE task = 'multilabel'
